"""Structured Streaming jobs that update tables and alerts from the live feed.

The feed has at-least-once delivery, and events can arrive days late. Results depend only on the set of
events received, regardless of ordering, duplicates or restarts. An alert is retracted if a late event
invalidates it.

Every job has a `start_...` function that takes a streaming DataFrame and a `Store`.
"""
