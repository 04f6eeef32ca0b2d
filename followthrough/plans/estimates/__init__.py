"""Approximate aggregations and predictions."""
