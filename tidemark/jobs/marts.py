"""Jobs for the shop's staging models and marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import marts, staging
from tidemark.sources.raw import CUSTOMERS, ORDERS, PAYMENT, read_source
from tidemark.sources.sinks import materialize_table as store_table
from tidemark.sources.sinks import publish_view


def staged_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged customers, published as the view ``stg_customers``."""
    return publish_view(staging.stg_customers(read_source(spark, source_dir, CUSTOMERS)), "stg_customers")


def staged_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders, published as the view ``stg_orders``."""
    return publish_view(staging.stg_orders(read_source(spark, source_dir, ORDERS)), "stg_orders")


def staged_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged payments in dollars, published as the view ``stg_payments``."""
    return publish_view(staging.stg_payments(read_source(spark, source_dir, PAYMENT)), "stg_payments")


def staged(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three staging models over the raw sources, as views."""
    return (staged_customers(spark, source_dir), staged_orders(spark, source_dir),
            staged_payments(spark, source_dir))


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged customers view."""
    return staged_customers(spark, source_dir)


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged orders view."""
    return staged_orders(spark, source_dir)


def stg_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged payments view."""
    return staged_payments(spark, source_dir)


def orders_pivoted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful payment dollars per order and method, as a view."""
    return publish_view(marts.orders_pivoted(staged_payments(spark, source_dir)), "orders_pivoted")


def dim_customers(spark: SparkSession, source_dir: str, profile: bool = True) -> DataFrame:
    """Build and store dim_customers, then profile it into the history tables."""
    customers, orders, payments = staged(spark, source_dir)
    stored = store_table(marts.dim_customers(customers, orders, payments), "dim_customers")
    if profile:
        from tidemark.plans.build import profile_dim_customers

        profile_dim_customers(stored)
    return stored


def fct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the order fact table; return it newest first."""
    orders, payments = staged_orders(spark, source_dir), staged_payments(spark, source_dir)
    stored = store_table(marts.fct_orders_unsorted(orders, payments), "fct_orders")
    return marts.sort_fct_orders(stored)


def customer_daily_orders(spark: SparkSession, source_dir: str,
                          start: dt.date = dt.date(2018, 1, 1), end: dt.date = dt.date(2018, 4, 1)) -> DataFrame:
    """Build and store daily order counts per customer over a calendar."""
    orders = staged_orders(spark, source_dir)
    return store_table(marts.customer_daily_orders(spark, orders, start, end), "customer_daily_orders")


def negative_payment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose payments sum below zero; empty means the data test passes."""
    return marts.negative_payment_totals(staged_payments(spark, source_dir))


def mart_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The declared column tests over the staged models and the marts' plans.

    The marts are tested as plans, not stored first: each feeds exactly one
    grouping of the report, so nothing is computed twice.  The nightly build
    (``build_marts``) runs the same tests on the stored tables.
    """
    from tidemark.plans.contracts import run_column_tests

    customers, orders, payments = staged(spark, source_dir)
    return run_column_tests({
        "stg_customers": customers, "stg_orders": orders, "stg_payments": payments,
        "dim_customers": marts.dim_customers(customers, orders, payments),
        "fct_orders": marts.fct_orders_unsorted(orders, payments),
    })


def build_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the nightly build and return the row count of every model."""
    from tidemark.plans.build import build_marts as build

    report, _ = build(spark, source_dir)
    return report


def dim_customers_profiled_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build dim_customers and return the statistics and quality rows logged for this run."""
    import uuid

    from tidemark.plans.build import profile_dim_customers

    customers, orders, payments = staged(spark, source_dir)
    stored = store_table(marts.dim_customers(customers, orders, payments), "dim_customers")
    logged = profile_dim_customers(stored, run_id=uuid.uuid4().hex)
    if logged is None:
        raise RuntimeError("profiling dim_customers failed")
    return logged


def source_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the raw orders source by its declared name, as models reference sources."""
    from tidemark.sources.raw import register_sources

    register_sources(spark, source_dir)
    return spark.table(ORDERS.name)


def ingest_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the raw files with their declared schemas, publish them, and count rows and missing keys."""
    from tidemark.sources.raw import ingest_report, register_sources

    return ingest_report(register_sources(spark, source_dir))


def source_freshness(spark: SparkSession, source_dir: str, as_of: dt.datetime = dt.datetime(2020, 1, 2)) -> DataFrame:
    """Latest load time per raw source against ``as_of`` minus one day."""
    from pyspark.sql import functions as F

    from tidemark.checks.freshness import freshness
    from tidemark.jobs._io import table

    return freshness([
        ("customers", table(spark, source_dir, "customers"), "_etl_loaded_at"),
        ("shop_orders", table(spark, source_dir, "shop_orders"), "_etl_loaded_at"),
        ("payments", table(spark, source_dir, "payments"), "_batched_at"),
    ], as_of=as_of, datepart="day", interval=1)


def model_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics of the orders table."""
    from tidemark.checks.profile import model_stats as stats
    from tidemark.jobs._io import table

    return stats(table(spark, source_dir, "shop_orders"), "shop_orders", row_threshold=1000)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality report of the orders table."""
    from tidemark.checks.profile import quality_report as report
    from tidemark.jobs._io import table

    return report(table(spark, source_dir, "shop_orders"), null_check_columns=["user_id", "status"],
                  duplicate_check="id", date_range_check="order_date", as_of=dt.date(2020, 1, 1))


def store_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the rows failing the accepted-status check and read them back."""
    from tidemark.checks.validate import validate
    from tidemark.jobs._io import table
    from tidemark.sources.sinks import store_failures as store

    bad = validate(table(spark, source_dir, "shop_orders"), "accepted_values", "status",
                   values=["placed", "shipped", "completed", "returned", "return_pending"], allow_nulls=False)
    return store(bad, "validate_accepted_values__shop_orders__status")


def materialize_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish stg_orders under its name and read it through the name."""
    orders = staging.stg_orders(read_source(spark, source_dir, ORDERS))
    publish_view(orders, "stg_orders")
    return spark.table("stg_orders")


def materialize_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild fct_orders in full as a new committed version and read it back."""
    orders, payments = staged_orders(spark, source_dir), staged_payments(spark, source_dir)
    return store_table(marts.fct_orders_unsorted(orders, payments), "fct_orders")


def fct_orders_replay(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Backfill the order facts by replaying every load day through the incremental refresh.

    The target starts empty, unless ``location`` names the folder of an earlier
    run's; then the replay goes on after its last committed day.
    """
    from tidemark.plans.incremental import replay_fct_orders
    from tidemark.storage import VersionedTable, new_run_dir

    target = VersionedTable(spark, location or new_run_dir(spark, "fct_orders_replay"))
    return replay_fct_orders(target, staged_orders(spark, source_dir), staged_payments(spark, source_dir))
