"""Structured Streaming jobs that load gifts as load runs land."""
