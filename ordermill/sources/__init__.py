"""Data sources and sinks: Parquet folders, CSV, JDBC and the warehouse."""
