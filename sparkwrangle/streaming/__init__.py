"""Structured Streaming jobs: statistics kept current from arriving files; per-frame work."""
