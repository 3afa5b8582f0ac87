"""Structured Streaming jobs over the scrape landing area."""
