"""Column expressions for data cleaning, dates, grids and planar geometry, and helpers for record batches."""
