"""Data sources and sinks: extracts, databases, topics and stored tables."""
