"""Incremental selection and key-based merge.

``high_water_mark`` fetches one scalar (the latest stored date) so the new
rows can be selected with a literal filter, which Parquet and partition
pruning can use.  ``merge_by_key`` is a pure function from the current
table and a change set to the merged table; callers write the result as a
new version (see ``tidemark.storage.VersionedTable``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.time import ntz_literal

# Mark used when the target holds no dates.
FLOOR_DATE = dt.date(1900, 1, 1)


class RepeatedKeyError(ValueError):
    """A change set holds a key more than once."""


def high_water_mark(target: DataFrame, column: str, floor=FLOOR_DATE):
    """Greatest non-NULL ``column`` of ``target``, or ``floor`` if there is none."""
    value = target.agg(F.max(column).alias("mark")).first()["mark"]
    return floor if value is None else value


def rows_after_mark(source: DataFrame, column: str, mark, full_refresh: bool = False) -> DataFrame:
    """Rows strictly later than ``mark`` (NULLs never), or all rows on a full refresh."""
    if full_refresh:
        return source
    zone_free = isinstance(mark, dt.datetime) and isinstance(source.schema[column].dataType, T.TimestampNTZType)
    return source.where(F.col(column) > (ntz_literal(mark) if zone_free else F.lit(mark)))


def assert_unique_keys(delta: DataFrame, key: list[str]) -> None:
    """Raise ``RepeatedKeyError`` if any key tuple occurs twice in ``delta``."""
    repeated = delta.groupBy(*key).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        example = {k: repeated[0][k] for k in key}
        raise RepeatedKeyError(f"change set repeats key {example}")


def merge_by_key(target: DataFrame, delta: DataFrame, key: list[str], update_columns: list[str] | None = None) -> DataFrame:
    """Merge ``delta`` into ``target`` on ``key``.

    New keys are inserted with the delta's row; matched keys keep the
    target's columns except ``update_columns`` (all non-key columns if not
    given), which take the delta's values, NULLs included; target rows
    without a match stay; nothing is deleted.  The column order is the
    target's.  The caller should check the delta's keys first
    (``assert_unique_keys``).

    Plan: the target is joined to the change set, which Spark broadcasts if
    its bytes allow, and only keys are shuffled to find the new rows.  A match
    marker, not ``coalesce``, chooses each column, so a delta can set a value to NULL.
    """
    cols = target.columns
    update = set(update_columns) if update_columns is not None else set(cols) - set(key)
    t = target.withColumn("__in_target", F.lit(True))
    d = delta.select(*[F.col(c).alias(f"__d_{c}") for c in cols]).withColumn("__in_delta", F.lit(True))
    cond = [t[k] == d[f"__d_{k}"] for k in key]
    in_t, in_d = F.col("__in_target").isNotNull(), F.col("__in_delta").isNotNull()

    def pick(c: str):
        if c in key:
            return F.when(in_t, F.col(c)).otherwise(F.col(f"__d_{c}")).alias(c)
        if c in update:
            return F.when(in_d, F.col(f"__d_{c}")).otherwise(F.col(c)).alias(c)
        return F.when(in_t, F.col(c)).otherwise(F.col(f"__d_{c}")).alias(c)

    updated = t.join(d, cond, "left").select(*[pick(c) for c in cols])
    matched_keys = target.select(*key).join(delta.select(*key), key, "left_semi").distinct()
    return updated.unionByName(delta.select(*cols).join(matched_keys, key, "left_anti"))
