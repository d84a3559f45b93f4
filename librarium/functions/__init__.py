"""Column expressions used by the catalogue jobs."""
