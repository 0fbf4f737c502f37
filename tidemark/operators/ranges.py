"""Even, ordered buckets of a table, for windows over groups of any size.

A window needs all rows of a group in one task.  Rows can instead be cut into
buckets along the window's order, worked on bucket by bucket, and joined up at the
buckets' edges.  The cut points come from a sample, so each bucket holds about as
many rows wherever most rows lie; they change how the work is spread, never its
result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows that a bucket holds on average.  Smaller tables aren't cut.
ROWS_PER_BUCKET = 1_000_000

#: Most buckets; with more rows, buckets grow.
MOST_BUCKETS = 4096

_SAMPLED_PER_BUCKET = 30

# Cut points keep their microseconds.
_FORMATS = {name: "yyyy-MM-dd'T'HH:mm:ss.SSSSSS" for name in ("timestampNTZFormat", "timestampFormat")}


def order_bucket(df: DataFrame, order_by: list[str], nulls_last: bool = False, rows_per_bucket: int | None = None) -> Column | None:
    """The bucket of each row: a number that never falls along ``order_by``, ascending.

    None for a table of less than two buckets.  Counts ``df`` and reads a sample of the
    ordering columns, so costly inputs are better stored first.
    """
    return even_buckets(df, order_by, nulls_last, rows_per_bucket)[0]


def even_buckets(df: DataFrame, order_by: list[str], nulls_last: bool = False, rows_per_bucket: int | None = None) -> tuple[Column | None, int]:
    """``order_bucket`` and how many buckets there are."""
    rows = df.count()
    buckets = min(MOST_BUCKETS, rows // (rows_per_bucket or ROWS_PER_BUCKET))
    if buckets < 2:
        return None, 1
    values = [value for c in order_by for value in ((F.col(c).isNull(), F.col(c)) if nulls_last else (F.col(c),))]
    key = F.struct(*(value.alias(f"k{i}") for i, value in enumerate(values)))
    sample = df.select(key.alias("key")).sample(min(1.0, _SAMPLED_PER_BUCKET * buckets / rows), seed=0)
    sampled = sample.agg(F.sort_array(F.collect_list("key")).alias("keys"))
    place = lambda i: (i * F.size("keys") / buckets).cast("int")
    found = sampled.select(F.to_json(F.transform(F.sequence(F.lit(1), F.lit(buckets - 1)), lambda i: F.get("keys", place(i))), _FORMATS).alias("cuts"))
    cuts = F.from_json(F.lit(found.first()["cuts"]), T.ArrayType(sample.schema["key"].dataType).simpleString(), _FORMATS)
    # A binary search for the number of cut points at or before the row.
    steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(buckets.bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(cuts, at + step - 1) <= key, at + step).otherwise(at)), buckets
