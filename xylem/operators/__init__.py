"""DataFrame operators of the equation catalog and the measurement jobs."""
