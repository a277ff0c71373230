"""Data sources and sinks: input tables, sample files, published tables and external services."""
