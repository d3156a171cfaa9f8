"""Structured Streaming versions of the reports and the reading ingest."""
