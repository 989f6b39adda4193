"""NumPy kernels that run within a task on a bounded batch of texts, rows or tokens."""
