"""DataFrame -> DataFrame building blocks, independent of the football column names."""
