"""Column-level building blocks: rounding, geometry, text and bands."""
