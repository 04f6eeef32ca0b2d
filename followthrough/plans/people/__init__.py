"""Duplicate detection and identity resolution across partners."""
