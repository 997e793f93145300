"""Data sources and sinks: files, tables, broker topics and the SQL catalog."""
