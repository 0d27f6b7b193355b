"""Analyze individual fires: group detections into events and clusters, track spread, and process mapped perimeters."""
