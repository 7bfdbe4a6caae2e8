"""Data sources and sinks: table schemas, CSV parsing and output tables."""
