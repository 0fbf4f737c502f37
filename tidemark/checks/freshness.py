"""Source freshness: is each source's latest load recent enough?"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import ntz_literal


def freshness(sources: list[tuple[str, DataFrame, str]], as_of: dt.datetime, datepart: str = "day",
              interval: int = 1) -> DataFrame:
    """``(source_table, most_recent, threshold, stale)`` per source.

    ``most_recent`` is the greatest load time; ``stale`` is true when it is
    before ``as_of`` minus the interval, false for an empty or all-NULL
    column.  Each source is read once, by one global aggregate.
    """
    threshold = F.timestamp_add(datepart.upper(), F.lit(-int(interval)), ntz_literal(as_of))
    parts = []
    for name, df, column in sources:
        parts.append(df.agg(F.max(column).cast("timestamp_ntz").alias("most_recent")).select(
            F.lit(name).alias("source_table"), "most_recent",
            threshold.cast("timestamp_ntz").alias("threshold"),
            F.coalesce(F.col("most_recent") < threshold, F.lit(False)).alias("stale"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
