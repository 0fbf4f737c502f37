"""Jobs for state, history and attribution models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import ntz_literal
from tidemark.jobs._io import table
from tidemark.jobs.marts import staged_orders, staged_payments
from tidemark.plans import attribution, history, sessions
from tidemark.plans.marts import fct_orders_unsorted
from tidemark.storage import VersionedTable, new_run_dir


def latest_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of each order with a clean status."""
    return history.latest_orders(table(spark, source_dir, "shop_orders"))


def customer_snapshot(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Merge the loads that the stored snapshot lacks into it and commit a version.

    ``location`` is the folder of the stored snapshot; scheduled runs pass a
    lasting one.  An empty or new location first gets the snapshot as it was
    before the last day of loads.  Loads at the latest stored time are merged
    again, since more of them may have arrived; repeats change nothing.
    """
    loads = table(spark, source_dir, "customers")
    target = VersionedTable(spark, location or new_run_dir(spark, "customer_snapshot"))
    if not target.exists():
        last = loads.agg(F.max("_etl_loaded_at").alias("m")).first()["m"]
        target.write(history.customer_snapshot(loads if last is None else loads.where(F.col("_etl_loaded_at") < ntz_literal(last.date()))))
    current = target.read()
    latest = current.agg(F.max("valid_from").alias("m")).first()["m"]
    new_loads = loads if latest is None else loads.where(F.col("_etl_loaded_at") >= ntz_literal(latest))
    target.write(history.merge_snapshot(current, new_loads))
    return target.read()


def subscription_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscription periods that are invalid or run into the next period."""
    return history.subscription_overlaps(table(spark, source_dir, "subscriptions"))


def first_touch_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order revenue credited to the source of the first tagged visit of each customer."""
    orders, payments = staged_orders(spark, source_dir), staged_payments(spark, source_dir)
    return attribution.first_touch_attribution(table(spark, source_dir, "visits_web"),
                                               fct_orders_unsorted(orders, payments))


def order_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods during which each order kept one status."""
    return history.order_status_history(table(spark, source_dir, "shop_orders"))


def sessionized_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions of logged-in page views, split by 30 minutes of inactivity."""
    return sessions.sessionize(table(spark, source_dir, "visits_web"))


def app_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions of each customer on the site and in the app together."""
    return sessions.app_sessions(*(table(spark, source_dir, name) for name in ("visits_web", "visits_app", "app_logins")))
