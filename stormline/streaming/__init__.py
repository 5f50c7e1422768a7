"""Structured Streaming jobs that keep summaries current as readings and responses land."""
