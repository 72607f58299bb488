"""Approximate metrics with documented error bounds, for audiences too large to count exactly on every run."""
