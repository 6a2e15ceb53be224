"""I/O for input tables, CSV files, job outputs and scratch storage."""
