"""Where models go: views, versioned stored tables, failure stores, history tables.

Stored tables live under ``<checkpoint root>/tidemark/warehouse`` unless a
location is given.  Writes never modify a committed version in place (see
``tidemark.storage.VersionedTable``), so readers never see a half-written
table and a stopped run leaves the previous version readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import ntz_literal
from tidemark.storage import VersionedTable, checkpoint_root, path_exists


def warehouse_root(spark: SparkSession) -> str:
    """Folder of the stored tables under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tidemark/warehouse"


def table_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Folder of one stored table."""
    return f"{(root or warehouse_root(spark)).rstrip('/')}/{name}"


def stored_table(spark: SparkSession, name: str, root: str | None = None) -> VersionedTable:
    """A stored table as a versioned table."""
    return VersionedTable(spark, table_location(spark, name, root))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` under ``name`` without storing it; reads see current inputs."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize_table(df: DataFrame, name: str, root: str | None = None,
                      partition_by: list[str] | None = None) -> DataFrame:
    """Rebuild ``name`` in full as a new committed version and return it read back."""
    table = stored_table(df.sparkSession, name, root)
    version = table.write(df, partition_by=partition_by)
    return table.read(version)


def store_failures(violations: DataFrame, check_name: str, root: str | None = None) -> DataFrame:
    """Save a check's offending rows as ``failures/<check_name>``, replacing an earlier copy."""
    return materialize_table(violations, f"failures/{check_name}", root)


def append_history(rows: DataFrame, location: str, key: list[str], check_existing: bool = True) -> DataFrame:
    """Append rows to a history table, skipping keys it already holds.

    Earlier rows are never rewritten.  Only the key columns of the existing
    history are read for the check, so the anti join moves little data; a
    caller whose keys are new by construction (a fresh run id) can skip it.
    Returns the whole history afterwards.
    """
    spark = rows.sparkSession
    if check_existing and path_exists(spark, f"{location}/_SUCCESS"):
        existing = spark.read.parquet(location).select(*key)
        rows = rows.join(existing, [rows[k].eqNullSafe(existing[k]) for k in key], "left_anti")
    rows.dropDuplicates(key).write.mode("append").parquet(location)
    return spark.read.parquet(location)


def audit_rows(df: DataFrame, table_name: str, run_id: str, run_at, target: str) -> DataFrame:
    """One audit row for a profiled table: counts and estimated size for this run."""
    from tidemark.checks.profile import estimated_size_mb

    n_cols = len(df.columns)
    rows = F.col("row_count")
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(run_id).alias("run_id"),
        F.lit(table_name).alias("table_name"),
        ntz_literal(run_at).alias("run_at"),
        F.lit(target).alias("target"),
        rows.cast("bigint").alias("row_count"),
        F.lit(n_cols).cast("int").alias("column_count"),
        estimated_size_mb(rows, n_cols).alias("estimated_size_mb"),
    )


def append_audit(location: str, tables: list[tuple[str, DataFrame]], run_id: str, run_at, target: str) -> DataFrame:
    """Append one audit row per profiled table for this run; return the whole history.

    Rows of earlier runs are never rewritten, and appending a run id again
    keeps one row per ``(run_id, table_name)``.
    """
    rows = None
    for name, df in tables:
        row = audit_rows(df, name, run_id, run_at, target)
        rows = row if rows is None else rows.unionByName(row)
    return append_history(rows, location, ["run_id", "table_name"])
