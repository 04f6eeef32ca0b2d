"""Data sources and sinks: schemas, input tables, CSV files, published tables and scratch space."""
