"""Materialized tables maintained incrementally with Structured Streaming."""
