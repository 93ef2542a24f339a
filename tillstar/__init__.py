"""Retail sales analytics on a star schema, built on PySpark."""

from tillstar.session import build_session
from tillstar.star import Star

__all__ = ["Star", "build_session"]
