"""Read, validate and load CSV extracts."""
