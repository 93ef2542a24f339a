"""Structured Streaming jobs that incrementally update a stored table as files arrive.

Each job takes its input streams and a ``target`` directory for its table and checkpoint. Without ``every``, it
processes all available data and returns the table. With a trigger interval such as ``"1 minute"``, it runs until
stopped. In both modes, restarting on the same target resumes without losing or duplicating rows.
"""
