"""Grouping helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData


def group_by_first(df: DataFrame, n: int) -> GroupedData:
    """Group by the first ``n`` columns of ``df`` (grouping by position)."""
    if n <= 0 or n > len(df.columns):
        raise ValueError(f"cannot group by the first {n} of {len(df.columns)} columns")
    return df.groupBy(*df.columns[:n])
