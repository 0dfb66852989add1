"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a root directory for its output and checkpoint, and
returns a ``DataStreamWriter``. The caller sets the trigger and starts the query.
"""
