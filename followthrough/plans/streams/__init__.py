"""Backfills of the streaming jobs from the archived feed."""
