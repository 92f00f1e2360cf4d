"""Readers and writers for dataset configs, stored tables, delimited text, grid files and saved state."""
