"""Models that are trained by aggregation and saved as tables."""
