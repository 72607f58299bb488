"""Video engagement analytics on Spark: ingestion, a star schema, reports and models."""

__version__ = "0.1.0"
