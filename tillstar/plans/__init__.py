"""Scheduled batch jobs. Each overwrites its outputs, so it is idempotent and safe to rerun."""
