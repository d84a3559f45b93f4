"""Incremental versions of the catalogue, curation, search and cover jobs on Structured Streaming."""
