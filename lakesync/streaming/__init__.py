"""Structured Streaming consumers that upsert each micro-batch into a lake table."""
