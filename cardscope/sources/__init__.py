"""Input schemas, readers, and output stores for jobs."""
