"""Generic DataFrame transformations that are not tied to a specific table.

All operators assume the data may be skewed, with one key accounting for a large share of the rows.
"""
