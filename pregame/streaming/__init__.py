"""Structured Streaming jobs that keep the stored tables current from the change feed."""
