"""The ledger, its layers and the attempt history."""
