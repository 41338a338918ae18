"""Writers for the tracker's result tables."""
