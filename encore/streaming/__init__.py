"""Structured Streaming jobs: validated ingestion of play files and running per-track totals."""
