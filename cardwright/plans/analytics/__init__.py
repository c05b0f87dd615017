"""Company, market and network analytics jobs."""
