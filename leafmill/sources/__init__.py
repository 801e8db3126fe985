"""Data sources and sinks: datasets, files, tables and remote services."""
