"""DataFrame-to-DataFrame building blocks of the catalogue jobs."""
