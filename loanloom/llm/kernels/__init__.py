"""Per-batch compute kernels for operators whose algorithms need a separate module."""
