"""Compliance checks for consent, calling hours and retries after permanent errors."""
