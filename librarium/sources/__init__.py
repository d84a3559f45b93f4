"""Readers and writers for the catalogue's files and tables."""
