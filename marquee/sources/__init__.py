"""Typed scans of the stored tables and of the HTTP request log."""
