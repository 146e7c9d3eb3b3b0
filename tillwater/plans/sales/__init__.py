"""Batch jobs over shop purchases."""
