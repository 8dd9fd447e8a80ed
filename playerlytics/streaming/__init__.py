"""Structured Streaming jobs: activity ingest and record-by-record scoring."""
