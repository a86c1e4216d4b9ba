"""Calendar expressions that do not depend on the session's time zone."""

from __future__ import annotations


def utc_month(timestamp: str) -> str:
    """SQL of the first day of the UTC calendar month that `timestamp` lies in."""
    days = f"CAST(floor(unix_seconds({timestamp}) / 86400) AS INT)"
    return f"trunc(date_add(DATE'1970-01-01', {days}), 'MM')"
