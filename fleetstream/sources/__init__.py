"""Readers for message feeds and lookup tables, batch and streaming."""
