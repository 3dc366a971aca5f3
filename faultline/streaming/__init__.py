"""Structured Streaming jobs: continuous ingestion into the keyed readings
table, continuous scoring of live readings and failure alerts."""
