"""Data sources and sinks: input tables, delivered CSV files and stored tables."""
