"""Reusable DataFrame operations used to build the jobs."""
