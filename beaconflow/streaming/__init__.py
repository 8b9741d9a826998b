"""Structured Streaming jobs over the beacon topic and demo text streams."""
