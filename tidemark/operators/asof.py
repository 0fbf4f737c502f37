"""The as-of join: what was known last at a point in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.windows import carry_forward


def as_of_join(left: DataFrame, right: DataFrame, on: list[str], left_time: str, right_time: str, take: list[str],
               tie_break: list[str] = (), rows_per_bucket: int | None = None) -> DataFrame:
    """``left`` with the ``take`` columns of the latest ``right`` row of its ``on`` values at or before its time.

    Of right rows of the same time, the one with the greatest ``tie_break`` values
    counts.  Left rows without such a row, or with a null key or time, get nulls.
    Both sides are put in one order and the latest right row is carried forward, so
    no pairs are made; a key with many rows is spread over tasks.
    """
    found = right.dropna(subset=[*on, right_time]).select(
        *on, F.col(right_time).alias("__at"), F.lit(0).alias("__side"), F.struct(*tie_break, F.lit(0)).alias("__tie"), F.struct(*take).alias("__found"))
    asked = left.select(*on, F.col(left_time).alias("__at"), F.lit(1).alias("__side"), F.struct(*left.columns).alias("__row"))
    both = found.unionByName(asked, allowMissingColumns=True)
    joined = carry_forward(both, on, ["__at", "__side", "__tie"], "__found", "__latest", rows_per_bucket=rows_per_bucket)
    return joined.where(F.col("__side") == 1).select("__row.*", *(F.col("__latest")[c].alias(c) for c in take))
