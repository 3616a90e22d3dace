"""I/O for input tables, job output and intermediate results."""
