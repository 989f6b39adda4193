"""Readers and writers: dump files, CSV, stored tables, scratch space and the cover service."""
