"""The nightly build: stage, build and store the marts, test and profile them."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.checks.profile import model_stats, quality_report
from tidemark.functions.time import ntz_literal
from tidemark.sources.sinks import append_history, table_location

log = logging.getLogger(__name__)

# Post-build profile of dim_customers: row threshold and checks.
DIM_CUSTOMERS_ROW_THRESHOLD = 50
DIM_CUSTOMERS_QUALITY = dict(
    null_check_columns=["customer_id", "first_name", "last_name"],
    duplicate_check="customer_id",
)


def profile_table(df: DataFrame, table_name: str, row_threshold: int, quality: dict,
                  run_id: str | None = None, run_at: dt.datetime | None = None) -> DataFrame | None:
    """Log a table's statistics and quality report to the profile history.

    Returns the rows logged for this run in long form
    ``(run_id, run_at, table_name, check_name, metric, outcome)``.  Profiling
    never fails the caller: errors are logged and give ``None``.
    """
    spark = df.sparkSession
    fresh_run = run_id is None
    run_id = run_id or uuid.uuid4().hex
    run_at = run_at or dt.datetime.now().replace(microsecond=0)
    try:
        stats = model_stats(df, table_name, row_threshold)
        stats_long = stats.select(F.inline(F.array(
            F.struct(F.lit("row_count").alias("check_name"), F.col("row_count").cast("double").alias("metric"),
                     F.col("status").alias("outcome")),
            F.struct(F.lit("column_count").alias("check_name"), F.col("column_count").cast("double").alias("metric"),
                     F.col("status").alias("outcome")),
            F.struct(F.lit("estimated_size_mb").alias("check_name"), F.col("estimated_size_mb").alias("metric"),
                     F.col("status").alias("outcome")),
        )))
        quality_rows = quality_report(df, **quality).withColumn("check_name", F.concat(F.lit("quality:"), "check_name"))
        rows = stats_long.unionByName(quality_rows).select(
            F.lit(run_id).alias("run_id"),
            ntz_literal(run_at).alias("run_at"),
            F.lit(table_name).alias("table_name"),
            "check_name", "metric", "outcome",
        )
        history = append_history(rows, table_location(spark, "profiles/history"),
                                 ["run_id", "table_name", "check_name"], check_existing=not fresh_run)
        return history.where(F.col("run_id") == run_id)
    except Exception as exc:  # profiling must not fail the build
        log.warning("profiling %s failed: %s", table_name, exc)
        return None


def profile_dim_customers(stored: DataFrame, run_id: str | None = None,
                          run_at: dt.datetime | None = None) -> DataFrame | None:
    """Profile the stored dim_customers as its build requires."""
    return profile_table(stored, "dim_customers", DIM_CUSTOMERS_ROW_THRESHOLD, DIM_CUSTOMERS_QUALITY,
                         run_id, run_at)


def build_marts(spark: SparkSession, source_dir: str, root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Stage, build and store every mart, then run the declared tests.

    Parents are built before children: the staging and pivoted models are
    published as views, dim_customers, fct_orders and customer_daily_orders
    are written as new committed versions, and the declared tests run on
    the stored tables.  dim_customers is profiled after it is written.  A
    failing test does not undo the stored tables.  Returns the build report
    ``(model, kind, row_count)`` and the test report.
    """
    from tidemark.plans import contracts, marts, staging
    from tidemark.sources.raw import CUSTOMERS, ORDERS, PAYMENT, read_source
    from tidemark.sources.sinks import materialize_table, publish_view

    customers = publish_view(staging.stg_customers(read_source(spark, source_dir, CUSTOMERS)), "stg_customers")
    orders = publish_view(staging.stg_orders(read_source(spark, source_dir, ORDERS)), "stg_orders")
    payments = publish_view(staging.stg_payments(read_source(spark, source_dir, PAYMENT)), "stg_payments")
    pivoted = publish_view(marts.orders_pivoted(payments), "orders_pivoted")
    # The three tables are independent: their write jobs are submitted together.
    with ThreadPoolExecutor(max_workers=3) as pool:
        dim_f = pool.submit(materialize_table, marts.dim_customers(customers, orders, payments), "dim_customers", root)
        fct_f = pool.submit(materialize_table, marts.fct_orders_unsorted(orders, payments), "fct_orders", root)
        daily_f = pool.submit(materialize_table, marts.customer_daily_orders(spark, orders),
                              "customer_daily_orders", root)
        dim, fct, daily = dim_f.result(), fct_f.result(), daily_f.result()

    built = [("stg_customers", "view", customers), ("stg_orders", "view", orders),
             ("stg_payments", "view", payments), ("orders_pivoted", "view", pivoted),
             ("dim_customers", "table", dim), ("fct_orders", "table", fct),
             ("customer_daily_orders", "table", daily)]
    report = None
    for name, kind, df in built:
        row = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("model"), F.lit(kind).alias("kind"), "row_count")
        report = row if report is None else report.unionByName(row)
    tests = contracts.run_column_tests({
        "stg_customers": customers, "stg_orders": orders, "stg_payments": payments,
        "dim_customers": dim, "fct_orders": fct,
    })
    # Profiling the stored dimension and storing the test report are independent too.
    with ThreadPoolExecutor(max_workers=2) as pool:
        profiled = pool.submit(profile_dim_customers, dim)
        stored_tests = pool.submit(materialize_table, tests, "test_reports/mart_contracts", root)
        profiled.result()
        test_report = stored_tests.result()
    return report, test_report
