"""Structured Streaming jobs that run continuously or in catch-up mode."""
