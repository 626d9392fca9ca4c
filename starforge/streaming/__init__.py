"""Structured Streaming jobs over trip rows and upload notifications."""
