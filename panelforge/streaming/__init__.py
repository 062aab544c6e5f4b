"""Structured Streaming jobs: validated ingestion with quarantine, first-arrival daily totals."""
