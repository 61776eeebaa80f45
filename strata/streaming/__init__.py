"""Structured Streaming forms of the alarm ingest, the alarm timeline and the replica."""
