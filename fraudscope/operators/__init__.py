"""DataFrame-to-DataFrame building blocks of the fraud jobs."""
