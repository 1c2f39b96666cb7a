"""Storage for output and intermediate tables on any file system that Spark supports."""
