"""Root cause analysis and cost estimates for process failures."""
