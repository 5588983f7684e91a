"""Structured Streaming jobs over the play log and the request log."""
