"""Structured Streaming jobs: continuous review ingest, live product scores,
request answering and model-answer parsing, all restartable from a durable
checkpoint with exactly-once output."""
