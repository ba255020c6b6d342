"""I/O for input tables, the catalog, result tables, scratch storage and databases."""
