"""Data sources: Parquet input tables, raw files and the stats API."""
