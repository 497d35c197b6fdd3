"""Subscription billing, revenue metrics and data audits on Apache Spark."""

from subtally.session import build_session
from subtally.sources.books import Books

__all__ = ["Books", "build_session"]
