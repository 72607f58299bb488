"""Incremental ingestion: plan API requests from watermarks, land responses in the raw zone, advance watermarks."""
