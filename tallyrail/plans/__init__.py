"""Batch jobs that move records from one layer to the next and store the result."""
