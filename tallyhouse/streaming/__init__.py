"""Structured Streaming jobs for clickstream data."""
