"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Every ``start_*`` function returns its running query. By default the query processes the available
data and stops, which suits a scheduled job; with an ``interval`` it keeps running. When restarted
on the same outputs, it resumes where it left off with exactly-once semantics.

Statements can arrive months late, so no job drops a transaction as late data.
"""
