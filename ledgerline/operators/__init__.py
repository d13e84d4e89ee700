"""DataFrame-to-DataFrame operators composed by the load jobs."""
