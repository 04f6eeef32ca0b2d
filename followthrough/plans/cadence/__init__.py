"""Observed outreach cadence and sensitivity to alternative policies."""
