"""Structured Streaming jobs that keep scorecard outputs current as operational rows arrive."""
