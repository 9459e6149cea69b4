"""Structured Streaming versions of the visit load and the live reports."""
