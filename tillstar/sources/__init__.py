"""Table readers and writers. Paths may be on any file system that Spark supports."""
