"""Readers and writers for input tables, ZIP archives, batch files, the fact store and published files."""
