"""Typed scans of the service's tables and of its HTTP request log."""
