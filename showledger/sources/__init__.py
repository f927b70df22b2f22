"""Readers and writers. All locations are Hadoop-compatible paths, local or remote."""
