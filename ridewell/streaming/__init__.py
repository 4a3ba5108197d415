"""Structured Streaming forms of the loads and running totals."""
