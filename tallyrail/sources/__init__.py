"""Data sources and sinks: tables, topics, dump files, databases and brokers."""
