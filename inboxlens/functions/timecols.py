"""Time expressions over UTC wall-time (``TIMESTAMP_NTZ``) columns."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from a ``datetime`` (one with a zone in UTC) or an ISO string."""
    if isinstance(value, _dt.datetime):
        if value.tzinfo:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.to_timestamp_ntz(F.lit(str(value)))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as a double, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a wall-time timestamp."""
    return F.to_date(ts)


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole microseconds (a long)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def mean_seconds(micros: Column) -> Column:
    """Aggregate: the mean of microsecond spans in seconds.

    Summing whole microseconds is exact, so the mean does not depend on the
    order in which partitions are combined.
    """
    return F.sum(micros).cast("double") / F.count(micros) / F.lit(1_000_000.0)


def max_seconds(micros: Column) -> Column:
    """Aggregate: the longest microsecond span in seconds."""
    return F.max(micros) / F.lit(1_000_000.0)
