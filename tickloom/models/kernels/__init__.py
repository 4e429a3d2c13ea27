"""NumPy kernels that each task runs on its partition, for computations with no suitable Spark ML equivalent."""
