"""I/O for input tables, text files, persisted tables and scratch storage."""
