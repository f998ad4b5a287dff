"""Structured Streaming jobs: the continuous pipeline, item landing and live monitors."""
