"""Structured Streaming jobs that incrementally update cleaned tables and reports."""
