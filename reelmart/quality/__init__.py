"""Data quality: validation, reconciliation, gaps, late-arriving data and suspicious traffic."""
