"""The gold layer: building, updating, publishing and serving the star schema."""
