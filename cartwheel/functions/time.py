"""Timestamp parsing, durations and calendar attributes.

Stamps carry no zone, so they become ``timestamp_ntz`` and durations are plain
differences, free of daylight-saving shifts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted stamp shape: yyyy-MM-dd HH:mm:ss with an optional fraction.
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?\z"

SECONDS_PER_DAY = 86400


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_timestamp(col: Column | str) -> Column:
    """Text to ``timestamp_ntz``; anything but a real calendar stamp gives null.

    The shape guard rejects texts an unguarded cast would accept (``2018``,
    ``now``, leading spaces); the ``try_cast`` rejects impossible dates such as
    ``2023-02-30`` or ``0000-00-00``.
    """
    c = _c(col)
    return F.when(c.rlike(TIMESTAMP_SHAPE), c.try_cast("timestamp_ntz"))


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Signed seconds from ``start`` to ``end``, microseconds kept; null propagates."""
    # A day-time interval cast to decimal counts its seconds exactly.
    return (_c(end) - _c(start)).cast("decimal(20,6)").cast("double")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Signed fractional days from ``start`` to ``end``; null if either is null."""
    return elapsed_seconds(start, end) / F.lit(float(SECONDS_PER_DAY))


def elapsed_whole_days(start: Column | str, end: Column | str) -> Column:
    """Fractional days truncated toward zero as an int; null becomes 0."""
    return F.coalesce(elapsed_days(start, end).cast("int"), F.lit(0))


def date_key(col: Column | str) -> Column:
    """A date or stamp as a ``yyyyMMdd`` integer."""
    d = F.to_date(_c(col))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_parts(col: Column | str) -> dict[str, Column]:
    """Date dimension attributes of a date column.

    ``day_of_week`` counts Monday as 0 and Sunday as 6; ``is_weekend`` is 1 for
    Saturday and Sunday.
    """
    d = _c(col)
    weekday = F.weekday(d)
    return {
        "date_id": date_key(d),
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "day": F.dayofmonth(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "day_of_week": weekday.cast("int"),
        "is_weekend": (weekday >= 5).cast("int"),
    }
