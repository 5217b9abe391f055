"""Data sources and sinks: files, catalog and database tables, and scratch storage."""
