"""Number series and calendars generated by ``spark.range``.

The row count is a scalar known on the driver, so the rows are produced in
parallel by ``spark.range`` rather than by one task or by cross joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import ntz_literal

# Rows generated per partition of a series or calendar.
ROWS_PER_PARTITION = 1_000_000

_DATE_UNITS = ("day", "week", "month", "quarter", "year")
_TIME_UNITS = {"hour": 3600, "minute": 60, "second": 1}


def _partitions(n: int) -> int:
    return max(1, -(-n // ROWS_PER_PARTITION))


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """``generated_number`` from 1 to ``upper_bound`` inclusive."""
    n = int(upper_bound)
    if n <= 0:
        raise ValueError(f"generate_series needs a positive upper bound, got {upper_bound}")
    return spark.range(1, n + 1, 1, _partitions(n)).select(F.col("id").alias("generated_number"))


def _as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    raise TypeError(f"expected a date, datetime or ISO string, got {type(value).__name__}")


def _truncate(value: dt.datetime, unit: str) -> dt.datetime:
    if unit == "year":
        return dt.datetime(value.year, 1, 1)
    if unit == "quarter":
        return dt.datetime(value.year, 3 * ((value.month - 1) // 3) + 1, 1)
    if unit == "month":
        return dt.datetime(value.year, value.month, 1)
    day = dt.datetime(value.year, value.month, value.day)
    if unit == "week":
        return day - dt.timedelta(days=day.weekday())  # weeks start on Monday
    if unit == "day":
        return day
    seconds = _TIME_UNITS[unit]
    epoch = dt.datetime(1970, 1, 1)
    elapsed = int((value - epoch).total_seconds()) // seconds * seconds
    return epoch + dt.timedelta(seconds=elapsed)


def intervals_between(datepart: str, start, end) -> int:
    """Number of ``datepart`` boundaries crossed from ``start`` to ``end``.

    Both ends are truncated to the unit before subtracting, so for months
    2018-01-31 to 2018-02-01 counts one.
    """
    a, b = _truncate(_as_datetime(start), datepart), _truncate(_as_datetime(end), datepart)
    if datepart == "year":
        return b.year - a.year
    if datepart == "quarter":
        return (b.year * 4 + (b.month - 1) // 3) - (a.year * 4 + (a.month - 1) // 3)
    if datepart == "month":
        return (b.year * 12 + b.month) - (a.year * 12 + a.month)
    if datepart == "week":
        return (b - a).days // 7
    if datepart == "day":
        return (b - a).days
    return int((b - a).total_seconds()) // _TIME_UNITS[datepart]


def date_spine(spark: SparkSession, datepart: str, start, end) -> DataFrame:
    """Column ``date_<datepart>``: ``start`` plus 0..n-1 units, the end excluded.

    Day, week, month, quarter and year spines over dates give ``date``
    values; hour, minute and second spines give ``timestamp_ntz`` values.
    """
    if datepart not in _DATE_UNITS and datepart not in _TIME_UNITS:
        raise ValueError(f"unsupported datepart {datepart!r}")
    n = intervals_between(datepart, start, end)
    if n <= 0:
        raise ValueError(f"date_spine from {start} to {end} by {datepart} is empty")
    k = spark.range(0, n, 1, _partitions(n)).select(F.col("id").cast("int").alias("k"))
    name = f"date_{datepart}"
    if datepart in _DATE_UNITS:
        first = F.lit(_as_datetime(start).date())
        if datepart in ("day", "week"):
            step = 7 if datepart == "week" else 1
            value = F.date_add(first, F.col("k") * F.lit(step))
        else:
            months = {"month": 1, "quarter": 3, "year": 12}[datepart]
            value = F.add_months(first, F.col("k") * F.lit(months))
        return k.select(value.alias(name))
    first_ts = ntz_literal(_as_datetime(start))
    return k.select(
        F.timestamp_add(datepart.upper(), F.col("k") * F.lit(1), first_ts).cast("timestamp_ntz").alias(name)
    )
