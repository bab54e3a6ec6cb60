"""DataFrame -> DataFrame building blocks; every one is lazy and distributed."""
