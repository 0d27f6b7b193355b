"""Readers and writers: Parquet tables, delimited text, polygon shapefiles and versioned folders."""
