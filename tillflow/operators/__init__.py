"""DataFrame -> DataFrame building blocks; they work on batch and streaming frames."""
