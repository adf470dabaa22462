"""Readers and writers for tables, files and documents on any file system accessible to Spark."""
