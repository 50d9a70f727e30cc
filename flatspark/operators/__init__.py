"""DataFrame-to-DataFrame building blocks of the intake jobs."""
