"""Data sources and sinks: topics, persisted tables, CSV and scratch storage."""
