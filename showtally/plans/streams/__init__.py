"""Streaming jobs that process all available input and then stop."""
