"""Structured Streaming jobs over the keyed measurement stream."""
