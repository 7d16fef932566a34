"""DataFrame transformations. Monetary values use decimal types throughout."""
