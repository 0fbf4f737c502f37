"""Time literals that do not depend on any time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal with the same wall-clock value as ``value``.

    Built from ISO text, so neither the Python process's nor the session's
    time zone shifts it; comparisons with ``timestamp_ntz`` columns stay
    plain literal filters that Parquet can push down.
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_start(ts: str | Column) -> Column:
    """Start of the hour of a ``timestamp_ntz`` value, from its wall-clock fields.

    ``date_trunc`` reads the value as an instant in the session time zone,
    which folds hours together on daylight-saving days; building the result
    from year, month, day and hour involves no time zone at all.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
