"""Calendar and duration expressions over zone-less trip timestamps.

Trip times are wall-clock ``timestamp_ntz`` values.  Durations are computed
on those values directly, so a clock change never shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_to_date(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def month_start(ts: ColumnOrName) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def hour_start(ts: ColumnOrName) -> Column:
    """The timestamp truncated to its hour, kept zone-less (no session zone involved)."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def epoch_seconds(ts: ColumnOrName) -> Column:
    """Whole seconds from 1970-01-01 00:00 to a zone-less timestamp."""
    return F.timestamp_diff("SECOND", _epoch(), _col(ts))


def duration_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole seconds from ``start`` to ``end``; negative when reversed."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def duration_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Duration in hours: whole-second difference / 3600, may be negative."""
    return duration_seconds(start, end) / F.lit(3600.0)


def duration_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Number of minute boundaries crossed from ``start`` to ``end``.

    Both times are truncated to the minute first, so 10:00:59 to 10:01:01
    counts 1 and the reverse -1.  Null when either input is null.
    """
    start_min = F.floor(epoch_seconds(start) / 60)
    end_min = F.floor(epoch_seconds(end) / 60)
    return (end_min - start_min).cast(T.LongType())
