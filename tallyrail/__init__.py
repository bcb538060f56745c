"""Incremental banking event processing on Spark: core tables, topics, raw events, stage tables."""

__version__ = "0.1.0"
