"""Readers and writers for input tables, point files, streams and stored results."""
