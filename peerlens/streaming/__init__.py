"""Structured Streaming jobs that keep per-account tables and the profile up to date."""
