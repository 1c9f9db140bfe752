"""Structured Streaming ingest of delivered CSV files."""
