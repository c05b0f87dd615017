"""Jobs that import tables from files and export them in other layouts."""
