"""Incremental ingest of sales export files as they land."""
