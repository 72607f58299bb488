"""Skew-resistant DataFrame operators that stay parallel even when one key has a third of all rows."""
