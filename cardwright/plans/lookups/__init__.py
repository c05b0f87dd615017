"""Short, commonly used queries against the stored tables."""
