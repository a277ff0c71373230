"""Structured Streaming versions of the jobs.

Readings can arrive weeks late, so the streams use no watermarks and never drop late data. Each ``start_``
function returns a running query that can be stopped at any time and restarted from its checkpoint.
"""
