"""Incremental refresh of the order fact table, and replays of past loads.

Refresh: read the stored target's high-water mark (one scalar), build the
fact rows of orders dated strictly after it, refuse a change set that holds
an order twice, merge it on ``order_id`` (new orders inserted; matched
orders take the new ``order_date`` and ``amount`` and keep their
``customer_id``; nothing deleted) and commit the result as a new version.
A stopped run leaves the previous version readable; rerunning completes it.

Replay: apply that refresh once per load day, as if the loads had arrived
one day at a time.  Rather than running one refresh per day, the change rows
of every day are computed at once: the mark before day ``L`` is the greatest
order date loaded before ``L`` (or the starting target's mark), so an order
row can only enter the change set of its own load day, and only if its date
is past that mark.  That is a per-day maximum, a running maximum over one
row per day, a join and the usual aggregates.  They are stored once, in order
of days.  Then each day commits by a mark of its own, from which on its version
can be read: the table from before the replay merged with the changes up to that
day.  The whole table is written only as the last day leaves it.  A run that is
stopped in between keeps the days that it has committed.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import ntz_literal
from tidemark.operators.incremental import (
    FLOOR_DATE, assert_unique_keys, high_water_mark, merge_by_key, rows_after_mark,
)
from tidemark.plans.marts import MONEY, SUCCESS, fct_orders_unsorted
from tidemark.sources.bucketed import BucketedTable
from tidemark.storage import VersionedTable, checkpointed, list_subdirs, make_folder

FACT_COLUMNS = ["order_date", "order_id", "customer_id", "amount"]
FACT_KEY = ["order_id"]
FACT_UPDATES = ["order_date", "amount"]


def refresh_fct_orders(target: BucketedTable | VersionedTable, stg_orders: DataFrame, stg_payments: DataFrame,
                       full_refresh: bool = False, lookback_days: int = 0) -> DataFrame:
    """Refresh the stored fact table and return the committed result.

    ``lookback_days`` moves the mark back so orders that arrive late, or on
    the mark's own day, are picked up too; their rows are then updated by
    the merge.  The default of 0 selects strictly after the mark.  A bucketed
    target is rewritten only where orders changed, a plain one as a whole.
    """
    if full_refresh or not target.exists():
        target.write(fct_orders_unsorted(stg_orders, stg_payments))
        return target.read()
    current = target.read()
    mark = high_water_mark(current, "order_date", FLOOR_DATE)
    if lookback_days:
        mark = mark - dt.timedelta(days=lookback_days)
    delta = fct_orders_unsorted(rows_after_mark(stg_orders, "order_date", mark), stg_payments)
    if isinstance(target, BucketedTable):
        target.merge(delta, FACT_UPDATES)
        return target.read()
    delta = checkpointed(delta)  # computed once, read by the key check, the size check and the merge
    assert_unique_keys(delta, FACT_KEY)
    merged = merge_by_key(current, delta, FACT_KEY, FACT_UPDATES)
    target.write(merged)
    return target.read()


def _visible_payment_sums(stg_payments: DataFrame, keys: DataFrame) -> DataFrame:
    """``(order_id, day, paid)``: successful dollars of each order batched on or before ``day``."""
    per_day = (
        stg_payments.where(F.col("status") == F.lit(SUCCESS))
        .groupBy("order_id", F.to_date("_batched_at").alias("pay_day"))
        .agg(F.sum("amount").alias("pay_sum"))
    )
    joined = keys.join(per_day, "order_id").where(F.col("pay_day") <= F.col("day"))
    return joined.groupBy("order_id", "day").agg(F.sum("pay_sum").alias("paid"))


def _with_amount(groups: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Fact rows of order groups ``(day, order_date, order_id, customer_id, k)`` with the
    amount visible on their day: k times the order's successful dollars."""
    paid = _visible_payment_sums(stg_payments, groups.select("order_id", "day").distinct())
    return groups.join(paid, ["order_id", "day"], "left").select(
        "day", "order_date", "order_id", "customer_id",
        (F.col("paid") * F.col("k")).cast(MONEY).alias("amount"),
    )


def _groups(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day", "order_date", "order_id", "customer_id").agg(F.count(F.lit(1)).alias("k"))


def apply_changes(slots: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge day-tagged change rows into a target, as one refresh per day would.

    Per order, the change of its latest day gives ``order_date`` and
    ``amount``; existing rows keep their ``customer_id``; an order new to
    the target takes the customer of its first change.  Both steps are
    aggregates and equi-joins on ``order_id``.
    """
    per_order = changes.groupBy("order_id").agg(
        F.max_by(F.struct("order_date", "amount"), "day").alias("latest"),
        F.min_by("customer_id", "day").alias("first_customer"),
    )
    updated = slots.join(per_order, "order_id", "left").select(
        F.when(F.col("latest").isNotNull(), F.col("latest.order_date")).otherwise(F.col("order_date"))
        .alias("order_date"),
        "order_id", "customer_id",
        F.when(F.col("latest").isNotNull(), F.col("latest.amount")).otherwise(F.col("amount")).alias("amount"),
    )
    inserted = per_order.join(slots.select("order_id").distinct(), "order_id", "left_anti").select(
        F.col("latest.order_date").alias("order_date"), "order_id",
        F.col("first_customer").alias("customer_id"), F.col("latest.amount").alias("amount"),
    )
    return updated.unionByName(inserted).select(*FACT_COLUMNS)


def replay_changes(stg_orders: DataFrame, stg_payments: DataFrame, after: dt.date | None,
                   start_mark: dt.date | None) -> tuple[DataFrame, DataFrame | None]:
    """Change rows of every load day after ``after`` (all days if None).

    Returns ``(changes, initial)``.  ``changes`` holds
    ``(day, order_date, order_id, customer_id, amount)``: the fact rows a
    refresh on ``day`` would merge.  When ``after`` is None the first load
    day is a full build and is returned separately as ``initial``.

    The mark before day ``L`` is the greatest order date loaded on an
    earlier replayed day, or ``start_mark``; a per-day maximum (one row per
    day) and a running maximum over those rows give it for every day at
    once.
    """
    orders = stg_orders.withColumn("day", F.to_date("_etl_loaded_at")).where(F.col("day").isNotNull())
    if after is not None:
        orders = orders.where(F.col("_etl_loaded_at") >= ntz_literal(after + dt.timedelta(days=1)))
    first_day = None
    initial = None
    if after is None:
        first_day = orders.agg(F.min("day").alias("d")).first()["d"]
        if first_day is None:
            raise ValueError("no load days to replay")
        initial = _with_amount(_groups(orders.where(F.col("day") == F.lit(first_day))), stg_payments).drop("day")
    per_day = orders.groupBy("day").agg(F.max("order_date").alias("day_max"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_day.select(
        "day",
        F.coalesce(F.greatest(F.max("day_max").over(earlier), F.lit(start_mark).cast("date")),
                   F.lit(FLOOR_DATE)).alias("mark"),
    )
    rows = orders if first_day is None else orders.where(F.col("day") > F.lit(first_day))
    # One row per load day: bounded by the calendar, so broadcast.
    candidates = rows.join(F.broadcast(marks), "day").where(F.col("order_date") > F.col("mark")).drop("mark")
    return _with_amount(_groups(candidates), stg_payments), initial


def _unwritten(target: VersionedTable) -> dict | None:
    """Log of a replay whose days have commits that the stored table doesn't include yet."""
    version = target.current_version()
    for name in list_subdirs(target.spark, f"{target.root}/_changes"):
        folder = f"{target.root}/_changes/{name}"
        days = sorted(list_subdirs(target.spark, f"{folder}/days")) if name.startswith(f"{version}-") else []
        if days:
            return {"days": days, "from": version, "changes": f"{folder}/rows"}
    return None


def _changed(target: VersionedTable, log: dict, day: str) -> DataFrame:
    """The table from before a replay with its changes up to ``day``."""
    changes = target.spark.read.parquet(log["changes"]).where(F.col("day") <= F.lit(day).cast("date"))
    return apply_changes(target.read(log["from"]), changes)


def _write_committed_days(target: VersionedTable) -> None:
    log = _unwritten(target)
    if log:
        target.write(_changed(target, log, log["days"][-1]), tag=json.dumps(log))


def _replays(target: VersionedTable) -> list[tuple[int | None, dict]]:
    """Log of each replay, oldest first, with the number of the version that it wrote, if it came to that."""
    tags = ((version, target.tag(version)) for version in target.versions())
    last = _unwritten(target)
    return [(version, json.loads(tag)) for version, tag in tags if tag] + ([(None, last)] if last else [])


def replayed_days(target: VersionedTable) -> list[dt.date]:
    """The days that replays have committed, in order."""
    return [dt.date.fromisoformat(day) for _, log in _replays(target) for day in log["days"]]


def fct_orders_as_of(target: VersionedTable, day: dt.date) -> DataFrame:
    """The target as the replay of ``day`` committed it."""
    for version, log in _replays(target):
        if version and day.isoformat() == log["days"][-1]:
            return target.read(version)
        if day.isoformat() in log["days"]:
            return _changed(target, log, day.isoformat())
    raise KeyError(f"{day} has not been replayed")


def replay_fct_orders(target: VersionedTable, stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Replay every load day of ``stg_orders`` through the incremental refresh.

    Each day has a committed version of its own, which ``fct_orders_as_of``
    reads, and a restart resumes after the last committed day.  A day whose
    change set repeats an order stops the replay with the target of the day
    before; once the data are corrected, the next run goes on from there.
    """
    _write_committed_days(target)  # of a run that was stopped
    tag = target.tag()
    done = dt.date.fromisoformat(json.loads(tag)["days"][-1]) if tag else None
    # Load days still to replay: one row per calendar day.
    days = [r["day"] for r in stg_orders.select(F.to_date("_etl_loaded_at").alias("day")).distinct()
            .where(F.col("day").isNotNull() & (F.lit(done).isNull() | (F.col("day") > F.lit(done))))
            .orderBy("day").collect()]
    if not days:
        return target.read()
    start_mark = high_water_mark(target.read(), "order_date", FLOOR_DATE) if done else None
    changes, initial = replay_changes(stg_orders, stg_payments, done, start_mark)
    if initial is not None:
        target.write(initial.select(*FACT_COLUMNS), tag=json.dumps({"days": [days.pop(0).isoformat()]}))

    folder = f"{target.root}/_changes/{target.current_version()}-{uuid.uuid4().hex[:12]}"
    changes.sortWithinPartitions("day").write.parquet(f"{folder}/rows")
    written = target.spark.read.schema(changes.schema).parquet(f"{folder}/rows")
    stop_day = written.groupBy("day", "order_id").count().where(F.col("count") > 1).agg(F.min("day").alias("d")).first()["d"]
    for day in days:
        if stop_day is None or day < stop_day:
            make_folder(target.spark, f"{folder}/days/{day}")
    _write_committed_days(target)
    return target.read()
