"""Dashboard metrics, charts, exception queue and lead search."""
