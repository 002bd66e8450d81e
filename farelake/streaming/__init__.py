"""Structured Streaming jobs: conform arriving trip rows into the lake, and
keep hourly pickup counts up to date."""
