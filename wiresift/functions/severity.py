"""Syslog severity levels and their names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Syslog severity levels 0 to 7 (RFC 5424).
SEVERITY_NAMES = [
    "emergency",
    "alert",
    "critical",
    "error",
    "warning",
    "notice",
    "informational",
    "debug",
]


def severity_name(level: Column, default: str) -> Column:
    """Return the name of severity ``level``, or ``default`` if it is null or outside 0 to 7."""
    return F.coalesce(F.get(F.lit(SEVERITY_NAMES), level), F.lit(default))
