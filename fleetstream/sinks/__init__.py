"""Sinks: JSON and statement feeds, and replay-safe counter tables."""
