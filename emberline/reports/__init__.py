"""Tabular reports on the archive. Each pre-aggregates detections before applying joins, ranking or window functions."""
