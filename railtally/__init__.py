"""Spark jobs for railway reporting, timetable maintenance and data quality checks."""

from railtally.session import build_session
from railtally.sources.railway import Railway

__all__ = ["Railway", "build_session"]
