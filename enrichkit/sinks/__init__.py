"""Sinks: text, JSON lines, CSV, catalog tables, and routing between them."""
