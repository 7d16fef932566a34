"""Predictive models, each trained on data up to a cutoff date and evaluated on the period after it."""
