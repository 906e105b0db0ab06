"""Helpers for timestamps without a time zone (``timestamp_ntz``).

``lit``, ``date_format`` and ``timestampdiff`` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    if timestamp is None:
        return expr("CAST(NULL AS timestamp_ntz)")
    if timestamp.tzinfo is not None:
        raise ValueError(f"{timestamp} has a time zone; warehouse times have none")
    return expr(f"TIMESTAMP_NTZ '{timestamp}'")


def format_timestamp(timestamp_col: str) -> Column:
    """Format a timestamp column as a string with six fractional digits.

    Open SCD2 versions end in the year 9999, which many clients cannot represent as a timestamp.
    """
    text = f"string({timestamp_col})"
    return expr(
        f"split_part({text}, '.', 1) || '.' || rpad(split_part({text}, '.', 2), 6, '0')"
    )


def micros_between(start_col: str, end_col: str) -> Column:
    """Return the microseconds elapsed from ``start_col`` to ``end_col``."""
    return expr(f"({end_col} - {start_col}) div INTERVAL '0.000001' SECOND")


@dataclass(frozen=True)
class TimeRange:
    """A filter on the half-open interval ``after < column <= until``; None means unbounded.

    Consecutive ranges have no overlaps or gaps, but any bound excludes null timestamps.
    """

    column: str
    after: datetime | None = None
    until: datetime | None = None

    def select(self, df: DataFrame) -> DataFrame:
        if self.after is not None:
            df = df.filter(col(self.column) > timestamp_ntz_literal(self.after))
        if self.until is not None:
            df = df.filter(col(self.column) <= timestamp_ntz_literal(self.until))
        return df
