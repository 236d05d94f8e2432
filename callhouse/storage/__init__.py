"""Storage for tables and intermediate results on any file system that Spark supports."""
