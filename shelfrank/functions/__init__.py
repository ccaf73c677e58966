"""Column expressions, and the two array kernels that run inside Spark tasks."""
