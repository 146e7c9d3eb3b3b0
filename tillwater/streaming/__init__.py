"""Structured Streaming jobs that ingest files as they arrive in a directory.

Each job processes the available data and returns. When rerun with the same output directory, it
resumes where it stopped, without losing or duplicating rows.
"""
