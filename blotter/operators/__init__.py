"""DataFrame-to-DataFrame operators of the incident jobs."""
