"""Ordered neighbours (previous / next row) that stay parallel on skewed keys.

A window partitioned by a key sends every row of that key to one task.  When
one key can hold a large share of the rows (a kiosk account, the NULL
group), ``neighbor`` splits each partition further by a *bucket* -- a
coarse, order-preserving function of the ordering, such as the day of a
timestamp -- and runs the window per ``(key, bucket)``.  Only the edge rows
of a bucket need the neighbouring bucket: the last row of each bucket is
kept in a summary (one row per key and bucket), the summary gets its own
window over buckets, and the result is joined back.  Where the order is given
by column names, large tables are cut into even buckets by themselves (see
``tidemark.operators.ranges``); otherwise the plain window is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ranges import order_bucket

def _cols(names) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def neighbor(
    df: DataFrame,
    partition_by: list[str],
    order_by: list[str | Column],
    value: str,
    name: str,
    direction: str = "previous",
    bucket: Column | None = None,
    last_flag: str | None = None,
    nulls_last: bool = False,
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Add ``name``: the ``value`` of the previous (or next) row in the partition.

    ``bucket`` must be non-decreasing along ``order_by`` within a partition
    and never NULL.  ``last_flag``, if given, names a boolean column that is
    true on the last row of each partition.  ``order_by`` may hold column names,
    for ascending order with NULLs first, or last if ``nulls_last``.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    shift = F.lag if direction == "previous" else F.lead
    parts = _cols(partition_by)
    if all(isinstance(c, str) for c in order_by):
        bucket = order_bucket(df, order_by, nulls_last, rows_per_bucket) if bucket is None else bucket
        order_by = [F.col(c).asc_nulls_last() if nulls_last else F.col(c) for c in order_by]
    if bucket is None:
        w = Window.partitionBy(*parts).orderBy(*order_by)
        out = df.withColumn(name, shift(F.col(value)).over(w))
        if last_flag:
            out = out.withColumn(last_flag, F.lead(F.lit(1)).over(w).isNull())
        return out

    b = "__bucket"
    keyed = df.withColumn(b, bucket)
    w = Window.partitionBy(*parts, F.col(b)).orderBy(*order_by)
    keyed = keyed.withColumns({
        name: shift(F.col(value)).over(w),
        "__edge": shift(F.lit(1)).over(w).isNull(),   # first (previous) or last (next) row of the bucket
        "__end": F.lead(F.lit(1)).over(w).isNull(),   # last row of the bucket
    })
    # Row of each bucket that the neighbouring bucket needs.
    far_edge = "__end" if direction == "previous" else "__first"
    if direction == "next":
        keyed = keyed.withColumn("__first", F.lag(F.lit(1)).over(w).isNull())
    keys = list(partition_by)
    renamed = {k: f"__k{i}" for i, k in enumerate(keys)}
    summary = keyed.where(F.col(far_edge)).select(
        *[F.col(k).alias(renamed[k]) for k in keys], F.col(b).alias("__sb"),
        F.col(value).alias("__edge_value"),
    )
    ws = Window.partitionBy(*[F.col(renamed[k]) for k in keys]).orderBy(F.col("__sb"))
    summary = summary.select(
        *[renamed[k] for k in keys], "__sb",
        shift(F.col("__edge_value")).over(ws).alias("__across"),
        F.lead(F.lit(1)).over(ws).isNull().alias("__last_bucket"),
    )
    # Only the edge rows need the neighbouring bucket; the rest pass through
    # without moving, so the join shuffles about one row per key and bucket.
    cond = [F.col(k).eqNullSafe(F.col(renamed[k])) for k in keys] + [F.col(b) == F.col("__sb")]
    edges = keyed.where(F.col("__edge") | F.col("__end")).join(summary, cond, "left").select(
        *df.columns,
        F.when(F.col("__edge"), F.col("__across")).otherwise(F.col(name)).alias(name),
        *([F.when(F.col("__end"), F.coalesce(F.col("__last_bucket"), F.lit(True))).otherwise(F.lit(False))
           .alias(last_flag)] if last_flag else []),
    )
    inner = keyed.where(~(F.col("__edge") | F.col("__end"))).select(
        *df.columns, F.col(name), *([F.lit(False).alias(last_flag)] if last_flag else []))
    return inner.unionByName(edges)


def first_row_per_group(df: DataFrame, partition_by: list[str], order_by: list[str],
                        descending: bool = False) -> DataFrame:
    """One whole row per group: the first by ``order_by`` (all in one direction).

    Runs as an aggregate of ``min``/``max`` over a struct that leads with the
    ordering columns, so partial aggregation combines rows before the
    shuffle and a hot group never lands in one task whole.  Ascending order
    puts NULLs first and descending order puts them last, as Spark's
    defaults do.  Ties between rows that differ elsewhere go to the larger
    (descending) or smaller (ascending) remaining values.
    """
    others = [c for c in df.columns if c not in partition_by]
    packed = F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order_by)],
                      *[F.col(c) for c in others])
    pick = F.max if descending else F.min
    agg = df.groupBy(*partition_by).agg(pick(packed).alias("__row"))
    return agg.select(*[F.col(c) if c in partition_by else F.col(f"__row.{c}").alias(c) for c in df.columns])


def deduplicate(df: DataFrame, partition_by: list[str], order_by: list[Column]) -> DataFrame:
    """The first whole row of each partition by an arbitrary ordering (window form).

    Prefer ``first_row_per_group`` when the ordering is one-directional; this
    form handles mixed directions and explicit NULL placement.
    """
    w = Window.partitionBy(*_cols(partition_by)).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")



def carry_forward(
    df: DataFrame,
    partition_by: list[str],
    order_by: list[str],
    value: str,
    name: str,
    bucket: Column | None = None,
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` at or before each row of its partition.

    ``order_by`` names columns in ascending order.  With a ``bucket``
    (non-decreasing along ``order_by``, never NULL) the running value is
    computed per ``(partition, bucket)``; rows before the first non-NULL
    value of their bucket take the last non-NULL value of the nearest
    earlier bucket, found through a summary of one row per bucket, so a hot
    partition is spread over many tasks.  Large tables are cut into even
    buckets where none are given.
    """
    parts = _cols(partition_by)
    order = [F.col(c) for c in order_by]
    upto = (Window.unboundedPreceding, Window.currentRow)
    bucket = order_bucket(df, order_by, rows_per_bucket=rows_per_bucket) if bucket is None else bucket
    if bucket is None:
        w = Window.partitionBy(*parts).orderBy(*order).rowsBetween(*upto)
        return df.withColumn(name, F.last(F.col(value), ignorenulls=True).over(w))
    b = "__bucket"
    keyed = df.withColumn(b, bucket)
    w = Window.partitionBy(*parts, F.col(b)).orderBy(*order).rowsBetween(*upto)
    keyed = keyed.withColumn("__local", F.last(F.col(value), ignorenulls=True).over(w))
    keys = list(partition_by)
    renamed = {k: f"__k{i}" for i, k in enumerate(keys)}
    # One row per (partition, bucket): the bucket's last non-NULL value (NULL if none) ...
    ordering = F.when(F.col(value).isNotNull(), F.struct(*order))
    summary = keyed.groupBy(*[F.col(k).alias(renamed[k]) for k in keys], F.col(b).alias("__sb")).agg(
        F.max_by(F.col(value), ordering).alias("__bucket_last"))
    # ... and the last non-NULL value of all earlier buckets.
    earlier = Window.partitionBy(*[F.col(renamed[k]) for k in keys]).orderBy("__sb") \
        .rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*[renamed[k] for k in keys], "__sb",
                             F.last("__bucket_last", ignorenulls=True).over(earlier).alias("__earlier"))
    # Only rows with no value yet in their bucket need the earlier buckets.
    cond = [F.col(k).eqNullSafe(F.col(renamed[k])) for k in keys] + [F.col(b) == F.col("__sb")]
    lacking = keyed.where(F.col("__local").isNull()).join(summary, cond, "left").select(
        *df.columns, F.col("__earlier").alias(name))
    found = keyed.where(F.col("__local").isNotNull()).select(*df.columns, F.col("__local").alias(name))
    return found.unionByName(lacking)
