"""Readers and writers. A location is any path or URI that Hadoop can open."""
