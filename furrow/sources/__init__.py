"""Data sources and sinks: tables, topics and the zone registry."""
