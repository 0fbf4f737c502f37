"""Table profiles: statistics and a quality report, as small DataFrames.

Each profile reads the table once with one wide aggregate (plus one
grouping for the repeated-value count), instead of one query per column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes assumed per cell when estimating a table's size.
BYTES_PER_CELL = 100
# Share of NULLs from which a NULL check is an error rather than a warning.
NULL_ERROR_SHARE = 0.05


def column_list(df: DataFrame) -> str:
    """``'name (type), ...'`` in column order."""
    return ", ".join(f"{f.name} ({f.dataType.simpleString()})" for f in df.schema.fields)


def estimated_size_mb(row_count: Column, column_count: int) -> Column:
    """Rough size in MB: rows times columns times 100 bytes."""
    return (row_count * F.lit(column_count) * F.lit(BYTES_PER_CELL) / F.lit(1024 * 1024)).cast("double")


def model_stats(df: DataFrame, table_name: str, row_threshold: int = 1000) -> DataFrame:
    """One row: row and column counts, column list, estimated size and status.

    ``status`` is ``'empty'`` with no rows, ``'small'`` under ``row_threshold``
    rows, else ``'ok'``.
    """
    n_cols = len(df.columns)
    rows = F.col("row_count")
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"),
        rows.cast("bigint").alias("row_count"),
        F.lit(n_cols).cast("int").alias("column_count"),
        F.lit(column_list(df)).alias("column_list"),
        estimated_size_mb(rows, n_cols).alias("estimated_size_mb"),
        F.when(rows == 0, "empty").when(rows < row_threshold, "small").otherwise("ok").alias("status"),
    )


def quality_report(
    df: DataFrame,
    null_check_columns: list[str] = (),
    duplicate_check: str | None = None,
    date_range_check: str | None = None,
    as_of: dt.date | None = None,
) -> DataFrame:
    """One row per check plus a ``summary`` row: ``(check_name, metric, outcome)``.

    * ``row_count``: passes above 0 rows, else error.
    * ``null:<col>``: metric is the NULL count; pass at 0, warn under 5%,
      error at 5% or more.
    * ``duplicate:<col>``: distinct values (NULL included) seen more than
      once; warn above 0.
    * ``date_range:<col>``: days from the earliest to the latest date;
      always passes, warns if a date lies after ``as_of``.
    * ``summary``: passed / total * 100, where warnings count as passed
      except duplicate warnings; error if any error, else warn if any
      warning, else pass.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(null_check_columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null_{i}"))
    if date_range_check:
        d = F.col(date_range_check)
        aggs += [F.min(d).alias("d_min"), F.max(d).alias("d_max")]
        after = d > F.lit(as_of) if as_of is not None else d > F.current_date()
        aggs.append(F.count_if(after).alias("d_future"))
    if duplicate_check:
        # One grouping on the duplicate column answers every check: each group
        # carries its partial counts, and the final aggregate adds them up.
        grouped = df.groupBy(duplicate_check).agg(*aggs)
        combine = [F.sum("n").alias("n")]
        combine += [F.sum(f"null_{i}").alias(f"null_{i}") for i in range(len(null_check_columns))]
        if date_range_check:
            combine += [F.min("d_min").alias("d_min"), F.max("d_max").alias("d_max"),
                        F.sum("d_future").alias("d_future")]
        combine.append(F.count_if(F.col("n") > 1).alias("dup_values"))
        stats = grouped.agg(*combine).select(
            F.coalesce(F.col("n"), F.lit(0)).alias("n"),
            *[F.coalesce(F.col(f"null_{i}"), F.lit(0)).alias(f"null_{i}") for i in range(len(null_check_columns))],
            *(["d_min", "d_max", F.coalesce(F.col("d_future"), F.lit(0)).alias("d_future")]
              if date_range_check else []),
            "dup_values",
        )
    else:
        stats = df.agg(*aggs)

    n = F.col("n")
    rows: list[tuple[str, Column, Column, Column]] = [
        ("row_count", n.cast("double"), F.when(n > 0, "pass").otherwise("error"), n > 0),
    ]
    for i, c in enumerate(null_check_columns):
        nulls = F.col(f"null_{i}")
        share = F.try_divide(nulls, n)
        outcome = (
            F.when(nulls == 0, "pass")
            .when(share < F.lit(NULL_ERROR_SHARE), "warn")
            .otherwise("error")
        )
        rows.append((f"null:{c}", nulls.cast("double"), outcome, outcome != "error"))
    if duplicate_check:
        dups = F.col("dup_values")
        rows.append((f"duplicate:{duplicate_check}", dups.cast("double"),
                     F.when(dups > 0, "warn").otherwise("pass"), dups == 0))
    if date_range_check:
        rows.append((f"date_range:{date_range_check}",
                     F.datediff(F.col("d_max"), F.col("d_min")).cast("double"),
                     F.when(F.col("d_future") > 0, "warn").otherwise("pass"), F.lit(True)))
    # The summary is computed from the same row, so the table is scanned once.
    n_pass = sum((F.coalesce(ok, F.lit(False)).cast("int") for _, _, _, ok in rows), F.lit(0))
    any_error = F.greatest(*[(o == "error").cast("int") for _, _, o, _ in rows], F.lit(0)) == 1
    any_warn = F.greatest(*[(o == "warn").cast("int") for _, _, o, _ in rows], F.lit(0)) == 1
    rows.append(("summary", (n_pass * F.lit(100.0) / F.lit(len(rows))).cast("double"),
                 F.when(any_error, "error").when(any_warn, "warn").otherwise("pass"), F.lit(True)))
    arr = F.array(*[
        F.struct(F.lit(name).alias("check_name"), metric.alias("metric"), outcome.alias("outcome"))
        for name, metric, outcome, _ in rows
    ])
    return stats.select(F.inline(arr))
