"""Output storage: shared working folders and Parquet tables."""
