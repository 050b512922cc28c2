"""Structured Streaming versions of the loads and counts, over files as they land."""
