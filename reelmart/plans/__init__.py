"""Shared logical plans: cleaned inputs and the star schema."""
