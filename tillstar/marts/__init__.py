"""The ELT pipeline: staging views and marts built on raw, unmodified exports."""
