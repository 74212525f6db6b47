"""Readers and writers. Paths are Hadoop paths, so they may point to a shared file system."""
