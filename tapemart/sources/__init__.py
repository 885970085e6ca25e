"""Storage I/O for feed files, stored tables and the catalog."""
