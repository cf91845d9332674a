"""Structured Streaming jobs: continuous intake, monitors, status updates and reconciliation."""
