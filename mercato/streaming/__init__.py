"""Incremental, restartable ingestion and live aggregates with Structured Streaming."""
