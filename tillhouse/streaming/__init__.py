"""Structured Streaming jobs that update warehouse tables in micro-batches."""
