"""Distinct values of a column and single scalars, kept as DataFrames."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import ntz_literal
from tidemark.operators.ordering import with_row_position


def column_values(df: DataFrame, column: str, max_records: int | None = None, default: list | None = None,
                  where: str | None = None, order_by: list[Column] | None = None) -> DataFrame:
    """``(value, n_rows, rank)``: distinct values (NULL included), commonest first.

    ``order_by`` gives another order, of ``value`` and ``n_rows``.  Ties go to the
    smaller value, NULL last.  With ``max_records`` only the
    top k are kept (a distributed top-k).  When no row qualifies and a
    ``default`` list is given, its values are returned with ``n_rows`` 0.
    """
    src = df.where(F.expr(where)) if where else df
    counts = src.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
    order = [*(order_by or [F.col("n_rows").desc()]), F.col("value").asc_nulls_last()]
    if max_records is not None:
        counts = counts.orderBy(*order).limit(max_records)
        ranked = counts.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    else:
        ranked = with_row_position(counts, order, "rank")
    ranked = ranked.select("value", "n_rows", F.col("rank").cast("int").alias("rank"))
    if default:
        value_type = counts.schema["value"].dataType
        total = counts.agg(F.count(F.lit(1)).alias("__n"))
        fallback = total.where(F.col("__n") == 0).select(F.inline(F.array(*[
            F.struct(F.lit(v).cast(value_type).alias("value"), F.lit(0).cast("bigint").alias("n_rows"),
                     F.lit(i + 1).cast("int").alias("rank"))
            for i, v in enumerate(default)
        ])))
        ranked = ranked.unionByName(fallback)
    return ranked


def single_value(result: DataFrame, default=None) -> DataFrame:
    """The first cell of ``result`` as a one-row DataFrame ``value``, or ``default`` when empty.

    Join it to another query (a one-row broadcast) to feed the scalar in
    without a round trip through the driver.
    """
    first = result.select(F.col(result.columns[0]).alias("value")).limit(1)
    if default is None:
        return first
    value_type = first.schema["value"].dataType
    total = first.agg(F.count(F.lit(1)).alias("__n"))
    literal = ntz_literal(default) if isinstance(default, dt.datetime) else F.lit(default)
    fallback = total.where(F.col("__n") == 0).select(literal.cast(value_type).alias("value"))
    return first.unionByName(fallback)


def scalar_or_default(agg_column: Column, default) -> Column:
    """An aggregate that falls back to ``default`` on an empty input (NULL result)."""
    return F.coalesce(agg_column, F.lit(default))
