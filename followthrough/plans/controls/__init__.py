"""Ingestion and routing controls, and action feeds derived from the ledger."""
