"""Batch jobs that read their input, apply operators and commit their output to a folder."""
