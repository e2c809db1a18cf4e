"""Structured Streaming jobs for monitoring, ingestion, live metrics and alerts."""
