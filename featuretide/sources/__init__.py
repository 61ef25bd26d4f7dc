"""Data sources and sinks: input tables, message topics and persisted output tables."""
