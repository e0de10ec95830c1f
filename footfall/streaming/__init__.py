"""Structured Streaming jobs: exactly-once landing and products kept current."""
