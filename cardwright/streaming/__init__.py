"""Streaming jobs over the feeds. Their results don't depend on arrival order, batch sizes or restarts."""
