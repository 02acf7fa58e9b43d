"""Atomic writes on any file system that Spark can write to."""
