"""Structured Streaming jobs over raw trips, job-run logs and alerts."""
