"""NumPy and Arrow helpers that run inside Spark tasks, on one bounded batch at a time."""
