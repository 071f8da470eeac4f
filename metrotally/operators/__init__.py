"""DataFrame-to-DataFrame building blocks of the ridership jobs."""
