"""Data sources and sinks: input tables, vendor responses and persisted tables."""
