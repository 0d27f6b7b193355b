"""Structured Streaming jobs that incrementally update tables as detections and revisions arrive."""
