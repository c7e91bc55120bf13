"""Structured Streaming jobs over the live feed and the landing recording folder."""
