"""Structured Streaming jobs: broker ingestion, real-time alerts and exactly-once delivery."""
