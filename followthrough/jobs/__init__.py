"""Batch jobs that publish tables to a `Store`. Each is safe to interrupt at any point and rerun."""
