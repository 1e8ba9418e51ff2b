"""Structured Streaming jobs: intake, hourly counts, audit log and charge sync."""
