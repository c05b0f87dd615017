"""Table definitions, and readers and writers for any file system that Spark supports."""
