"""Data profiling for the source tables."""
