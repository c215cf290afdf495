"""Readers and writers for raw files, Parquet inputs, job outputs and incrementally updated tables."""
