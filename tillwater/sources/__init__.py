"""Storage I/O: tables, raw files, output sinks and working directories."""
