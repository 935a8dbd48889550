"""Structured Streaming jobs: order files as they arrive, and event dedup."""
