"""Operators for camera frames, object detections and replies."""
