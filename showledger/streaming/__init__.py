"""Structured Streaming jobs that keep tables and reports up to date.

Each job takes a streaming DataFrame and an output location, and returns the started query. The
checkpoint is stored in that location, so a restart resumes without losing or duplicating input.
By default a job processes available input and stops; with `every="1 minute"` it keeps running.
No watermarks are used: historical catalog records can change, so late data is never dropped.
"""
