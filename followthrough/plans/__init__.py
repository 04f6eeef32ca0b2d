"""Named queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Settings are keyword arguments. Queries that publish tables accept `output_dir`. If it is omitted,
they write to a temporary directory that lasts for the lifetime of the application.

Each package keeps equivalent DuckDB statements next to its `queries.py`, written for clarity rather
than scale. The tests compare each query with its reference statement.
"""
