"""Structured Streaming jobs: topic ingest into the event table and the streaming hourly fact."""
