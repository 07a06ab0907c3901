"""Incremental processing of landed runs with Structured Streaming."""
