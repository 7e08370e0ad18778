"""NumPy and Arrow kernels that run within a task on a bounded chunk of the corpus."""
