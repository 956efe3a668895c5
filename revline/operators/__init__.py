"""DataFrame -> DataFrame operators of the sales jobs."""
