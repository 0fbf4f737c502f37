"""Periods of activity: events split into sessions by idle time, and overlapping periods merged."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ranges import even_buckets

# Tasks for each bucket of events.  Their number follows the rows, so that a task's memory
# doesn't grow with the table; left alone, Spark merges small shuffled rows into tasks of millions.
_TASKS_PER_BUCKET = 4


def sessions(events: DataFrame, by: list[str], time: str, gap_minutes: int, measures: dict[str, tuple[Column, Callable]],
             rows_per_bucket: int | None = None) -> DataFrame:
    """``by``, ``session_start``, ``session_end`` and the measures of each session.

    An event more than ``gap_minutes`` after the one before it starts a new session;
    events without a time are left out.  A measure is an aggregate of a session's events
    and the function that joins two of its results, such as ``(F.count("*"), F.sum)``.

    Events are first split bucket by bucket (see ``order_bucket``).  Only the first and
    the last session of a bucket can go on in another, so only these meet again.
    """
    events = events.where(F.col(time).isNotNull())
    (bucket, buckets), gap = even_buckets(events, [time], rows_per_bucket=rows_per_bucket), F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    spread = lambda rows, *keys: rows if bucket is None or not keys else rows.repartition(_TASKS_PER_BUCKET * buckets, *keys)
    starts = lambda start, end_before: F.when(end_before.isNull() | (start > end_before + gap), 1).otherwise(0)
    keyed = spread(events.withColumn("__bucket", F.lit(0) if bucket is None else bucket), *by, "__bucket")
    along = Window.partitionBy(*by, "__bucket").orderBy(time)
    numbered = keyed.withColumns({"__starts": starts(F.col(time), F.lag(time).over(along)), "__last": F.lead(F.lit(1)).over(along).isNull()})
    numbered = numbered.withColumn("__session", F.sum("__starts").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    bounds = [F.min(time).alias("session_start"), F.max(time).alias("session_end")]
    found = numbered.groupBy(*by, "__bucket", "__session").agg(*bounds, F.max("__last").alias("__last"), *(first.alias(name) for name, (first, _) in measures.items()))
    columns = [*by, "session_start", "session_end", *measures]
    if bucket is None:
        return found.select(columns)

    found = found.withColumn("__edge", F.col("__last") | (F.col("__session") == 1))
    over_buckets = Window.partitionBy(*by).orderBy("session_start", "session_end")
    edges = spread(found.where("__edge"), *by).withColumn("__starts", starts(F.col("session_start"), F.lag("session_end").over(over_buckets)))
    edges = edges.withColumn("__session", F.sum("__starts").over(over_buckets.rowsBetween(Window.unboundedPreceding, 0)))
    joined = edges.groupBy(*by, "__session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), *(join(name).alias(name) for name, (_, join) in measures.items()))
    return found.where("not __edge").select(columns).unionByName(joined.select(columns))


def merged_periods(periods: DataFrame, by: list[str], start: str, end: str) -> DataFrame:
    """``by``, ``start`` and ``end``: the longest periods without a break, from date periods that may overlap.

    A period lasts up to the day before ``end``, or forever where that is null; so one that
    starts on another's end goes on from it.  Periods without a start, or that end on or
    before it, don't count.  Periods of equal start are combined first, which leaves
    a group no more rows than the calendar has days.
    """
    open_end = F.lit("9999-12-31").cast("date")
    valid = periods.where(F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) > F.col(start))))
    longest = valid.groupBy(*by, F.col(start).alias("__start")).agg(F.max(F.coalesce(end, open_end)).alias("__end"))
    along = Window.partitionBy(*by).orderBy("__start")
    reached = F.max("__end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    cut = longest.withColumn("__new", F.when(reached.isNull() | (F.col("__start") > reached), 1).otherwise(0))
    numbered = cut.withColumn("__period", F.sum("__new").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy(*by, "__period").agg(F.min("__start").alias(start), F.nullif(F.max("__end"), open_end).alias(end))
    return merged.drop("__period")
