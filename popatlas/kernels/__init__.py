"""Small NumPy kernels that run inside Spark tasks on size-limited Arrow batches."""
