"""Current state and history models built from repeated loads.

Picking the latest load per key is an aggregate (``max`` over a struct led by
the load time), so partial aggregation merges a key's versions before the
shuffle.  Version chains per key use a window partitioned by the key, whose
groups are one entity's versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.windows import first_row_per_group, neighbor

# Order statuses after normalisation.
ORDER_STATUSES = ("placed", "shipped", "completed", "returned", "return_pending")


def latest_orders(orders: DataFrame) -> DataFrame:
    """The latest load of each order with its status trimmed, lower-cased and checked.

    A status outside the accepted list becomes NULL with ``status_valid``
    false.
    """
    latest = first_row_per_group(orders, ["id"], ["_etl_loaded_at"], descending=True)
    clean = F.lower(F.trim(F.col("status")))
    valid = F.coalesce(clean.isin(*ORDER_STATUSES), F.lit(False))
    return latest.select(
        "id", "user_id", "order_date",
        F.when(valid, clean).alias("status"), valid.alias("status_valid"),
        "store_id", "_etl_loaded_at",
    )


SNAPSHOT_COLUMNS = ["id", "first_name", "last_name", "email", "valid_from", "valid_to", "is_current"]


def customer_versions(loads: DataFrame) -> DataFrame:
    """One row per distinct ``(id, _etl_loaded_at)`` load: the record and its ``valid_from``."""
    return loads.select("id", "first_name", "last_name", "email", F.col("_etl_loaded_at").alias("valid_from")) \
        .dropDuplicates(["id", "valid_from"])


def close_versions(versions: DataFrame) -> DataFrame:
    """Add ``valid_to`` (the next version's start, NULL for the latest) and ``is_current``."""
    w = Window.partitionBy("id").orderBy("valid_from")
    return versions.withColumn("valid_to", F.lead("valid_from").over(w)) \
        .withColumn("is_current", F.col("valid_to").isNull()).select(*SNAPSHOT_COLUMNS)


def customer_snapshot(loads: DataFrame) -> DataFrame:
    """Validity intervals of every customer record from its repeated loads."""
    return close_versions(customer_versions(loads))


def merge_snapshot(snapshot: DataFrame, new_loads: DataFrame) -> DataFrame:
    """Merge new loads into a stored snapshot, closing the versions they replace.

    Only customers that received new loads are recomputed; every other
    customer's rows pass through unchanged.
    """
    fresh = customer_versions(new_loads)
    touched = fresh.select("id").distinct()
    untouched = snapshot.join(touched, "id", "left_anti")
    reopened = snapshot.join(touched, "id", "left_semi").select("id", "first_name", "last_name", "email", "valid_from")
    redone = close_versions(reopened.unionByName(fresh).dropDuplicates(["id", "valid_from"]))
    return untouched.select(*SNAPSHOT_COLUMNS).unionByName(redone)


def subscription_overlaps(subscriptions: DataFrame) -> DataFrame:
    """Subscription periods that are invalid or overlap the customer's next period.

    Periods are ordered by start, then end (open ends last), then id.  A
    renewal may start on the day the last period ends; a next period that
    starts earlier overlaps, and an open (running) period overlaps any later
    one.  A period is invalid with no start or with an end on or before its
    start.  Returns the
    period, the next period's id and start, and ``issue``:
    ``invalid``, ``overlaps_next`` or ``invalid_and_overlaps_next``.
    """
    order = [F.col("valid_from").asc_nulls_last(), F.col("valid_to").asc_nulls_last(), F.col("subscription_id")]
    base = subscriptions.select("subscription_id", "customer_id", "plan", "valid_from", "valid_to")
    with_next = neighbor(base, ["customer_id"], order, "valid_from", "next_valid_from", "next")
    with_next = neighbor(with_next, ["customer_id"], order, "subscription_id", "next_subscription_id", "next")
    invalid = F.col("valid_from").isNull() | (F.col("valid_to") <= F.col("valid_from"))
    has_next = F.col("next_subscription_id").isNotNull()
    overlaps = has_next & F.col("next_valid_from").isNotNull() & (
        F.col("valid_to").isNull() | (F.col("next_valid_from") < F.col("valid_to")))
    issue = (F.when(invalid & overlaps, "invalid_and_overlaps_next").when(invalid, "invalid")
             .when(overlaps, "overlaps_next"))
    return with_next.select(
        "subscription_id", "customer_id", "plan", "valid_from", "valid_to",
        "next_subscription_id", "next_valid_from", issue.alias("issue"),
    ).where(F.col("issue").isNotNull())



def order_status_history(orders: DataFrame) -> DataFrame:
    """Validity intervals of each order's normalised status from its repeated loads.

    Loads are de-duplicated on ``(id, _etl_loaded_at)``; a new interval
    starts at the first load and at every load whose normalised status
    (trimmed, lower-cased, NULL outside the accepted list) differs from the
    previous load's.  ``valid_to`` is the next interval's start, NULL (and
    ``is_current`` true) for the latest.  Windows are per order, whose loads
    are few.
    """
    clean = F.lower(F.trim(F.col("status")))
    versions = orders.select(
        "id", F.when(clean.isin(*ORDER_STATUSES), clean).alias("status"), "_etl_loaded_at",
    ).dropDuplicates(["id", "_etl_loaded_at"])
    w = Window.partitionBy("id").orderBy("_etl_loaded_at")
    changes = versions.where(F.col("id").isNotNull()).select(
        "*", F.lag("status").over(w).alias("__prev"), F.lag(F.lit(1)).over(w).isNull().alias("__first"),
    ).where(F.col("__first") | ~F.col("status").eqNullSafe(F.col("__prev")))
    nxt = F.lead("_etl_loaded_at").over(w)
    return changes.select(
        "id", "status", F.col("_etl_loaded_at").alias("valid_from"), nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )
