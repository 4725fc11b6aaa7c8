"""Batch jobs. Each reads a source without modifying it and publishes tables to a target folder."""
