"""Structured Streaming jobs: incremental totals and continuous cleaning of arriving files."""
