"""Structured Streaming jobs that process the live feed and incoming play files."""
