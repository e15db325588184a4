"""Structured Streaming jobs: the same operators, run per micro-batch."""
