"""Batch jobs that read and validate inputs, then overwrite or update stored outputs."""
