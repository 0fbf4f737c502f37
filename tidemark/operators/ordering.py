"""Total orderings with positions, and the development row cap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.storage import checkpointed

# Full targets: runs against these see every row; other targets get a row cap.
FULL_TARGETS = ("prod", "qa")

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_row_position(df: DataFrame, order_by: list[Column], name: str = "row_pos") -> DataFrame:
    """Sort ``df`` and number the rows 1..n in that order, in parallel.

    The sort range-partitions the rows; each row gets its partition index and
    in-partition index, the sorted data is checkpointed to the shared
    checkpoint folder so both passes see the same partitions, the per-
    partition counts (one row per partition) become offsets, and a broadcast
    join of that tiny table adds the offsets.  No step runs the whole table
    through one task.
    """
    tagged = checkpointed(df.orderBy(*order_by).withColumn("__mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("__mid"), _ROW_BITS)
    counts = tagged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    index = F.col("__mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    joined = tagged.join(F.broadcast(offsets), part == F.col("__part"))
    return joined.select((F.col("__offset") + index + F.lit(1)).alias(name), *df.columns)


def dev_limit(df: DataFrame, target: str, order_by: list[Column], cap: int = 100,
              full_targets=FULL_TARGETS) -> DataFrame:
    """All rows on a full target; otherwise the first ``cap`` rows by ``order_by``."""
    if target in full_targets:
        return df
    return df.orderBy(*order_by).limit(cap)
