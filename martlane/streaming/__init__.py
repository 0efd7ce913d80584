"""Structured Streaming jobs: sales totals and mentions kept current."""
