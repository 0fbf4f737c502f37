"""Splitting raw orders and payments into clean rows and rows that break a rule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.plans.history import ORDER_STATUSES

EARLIEST, LATEST = dt.date(1900, 1, 1), dt.date(2020, 1, 1)


def tagged(rows: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """``rows`` with ``failed_rules``: the names of all rules that they break, in alphabetical order, joined by commas."""
    return rows.withColumn("failed_rules", F.array_join(F.array_compact(F.array(*(F.when(broken, F.lit(name)) for name, broken in sorted(rules.items())))), ","))


def _with_known(rows: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """``rows`` with ``__known``: whether ``column`` is among the ids ``known``."""
    ids = known.where(F.col("id").isNotNull()).select(F.col("id").alias("__id")).distinct()
    return rows.join(ids, F.col(column) == F.col("__id"), "left").withColumn("__known", F.col("__id").isNotNull()).drop("__id")


def split_sources(orders: DataFrame, payments: DataFrame, customers: DataFrame, location: str) -> DataFrame:
    """``(source_table, record_id, loaded_at, failed_rules, copies)`` of every quarantined record.

    Each source is stored once under ``location``, in the folders ``<source>/clean=true`` and, with
    ``failed_rules``, ``<source>/clean=false``; copies are kept.  A payment is clean only if its order is.
    """
    spark = orders.sparkSession

    def store(name: str, rows: DataFrame, rules: dict[str, Column]) -> DataFrame:
        split = tagged(rows, rules).drop("__known")
        is_clean = F.col("failed_rules") == ""
        split.where(is_clean).drop("failed_rules").write.parquet(f"{location}/{name}/clean=true")
        split.where(~is_clean).write.parquet(f"{location}/{name}/clean=false")
        return spark.read.parquet(f"{location}/{name}/clean=true")

    user, date, order = F.col("user_id"), F.col("order_date"), F.col("orderid")
    clean_orders = store("shop_orders", _with_known(orders, "user_id", customers), {
        "order_date_range": date.isNull() | (date < F.lit(EARLIEST)) | (date > F.lit(LATEST)),
        "status_invalid": ~F.coalesce(F.col("status").isin(*ORDER_STATUSES), F.lit(False)),
        "user_id_null": user.isNull(),
        "user_id_unknown": user.isNotNull() & ~F.col("__known"),
    })
    store("payments", _with_known(payments, "orderid", clean_orders), {"orderid_null": order.isNull(), "orderid_unknown": order.isNotNull() & ~F.col("__known")})

    def listed(name: str, loaded_at: str) -> DataFrame:
        rows = spark.read.parquet(f"{location}/{name}/clean=false")
        record = [F.lit(name).alias("source_table"), F.col("id").cast("string").alias("record_id"), F.col(loaded_at).alias("loaded_at")]
        return rows.groupBy(*record).agg(F.max("failed_rules").alias("failed_rules"), F.count(F.lit(1)).alias("copies"))

    return listed("shop_orders", "_etl_loaded_at").unionByName(listed("payments", "_batched_at"))
