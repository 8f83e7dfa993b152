"""Structured Streaming versions of the alerting jobs."""
