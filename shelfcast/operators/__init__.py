"""DataFrame-to-DataFrame building blocks of the demand jobs."""
