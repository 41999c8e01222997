"""Read and write files, catalog tables and databases."""
