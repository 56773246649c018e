"""Readers and writers: input tables, statement files, rule files and stored tables."""
