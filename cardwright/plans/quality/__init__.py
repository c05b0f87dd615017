"""Profiling of the stored tables, and data quality checks for the tables and their feeds."""
