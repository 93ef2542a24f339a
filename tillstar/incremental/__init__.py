"""Incremental loads that update stored tables batch by batch instead of reloading all history.

A batch ID identifies a fixed set of rows. Merging an already processed batch ID is a no-op, so jobs are
idempotent and can be rerun after an interruption.
"""
