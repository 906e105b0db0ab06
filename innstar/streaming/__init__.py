"""Structured Streaming implementations of the load jobs."""
