"""Streaming ingest of delivered events and log objects, and continuously maintained reports."""
