"""Batch operators over whole tables, grouped by the service area they serve."""
