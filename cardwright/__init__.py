"""Spark jobs for card payment analytics and table maintenance."""

__version__ = "0.1.0"
