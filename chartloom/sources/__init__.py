"""Readers and writers for the file formats used by the jobs."""
