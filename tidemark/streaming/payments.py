"""Payments stream: latest version per payment, successful dollars per order.

State lives in two tables, and each micro-batch writes new versions of only the
buckets it touches, so the work per batch follows the batch, not the table:

* ``latest``  -- the latest version of every payment id, bucketed by id.
* ``totals``  -- per order: successful payment count, count of non-NULL
  amounts and their sum in cents, bucketed by order id.  Totals are kept
  additively: a batch adds the contributions of new versions and subtracts
  those of the versions they replace.

Both tables switch to the new buckets in one commit (see ``StreamTables``), so a
batch that was stopped runs again from the state before it and counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.marts import MONEY, SUCCESS
from tidemark.storage import checkpointed
from tidemark.streaming.state import KeyedStreamTables

LATEST_COLUMNS = ["id", "orderid", "status", "amount", "_batched_at"]
SUMS = ["n_payments", "n_amount", "sum_cents"]


def order_totals(latest: DataFrame) -> DataFrame:
    """``(orderid, success_amount, n_payments)`` over latest versions with status exactly 'success'."""
    from tidemark.functions.money import cents_to_dollars

    return (
        latest.where((F.col("status") == F.lit(SUCCESS)) & F.col("orderid").isNotNull())
        .groupBy("orderid")
        .agg(F.sum(cents_to_dollars("amount")).cast(MONEY).alias("success_amount"),
             F.count(F.lit(1)).alias("n_payments"))
    )


def _contributions(versions: DataFrame, sign: int) -> DataFrame:
    """What payments add to their orders' totals, or take away if ``sign`` is -1."""
    return versions.where((F.col("status") == F.lit(SUCCESS)) & F.col("orderid").isNotNull()).select(
        "orderid", F.lit(sign).cast("bigint").alias("n_payments"),
        (F.col("amount").isNotNull().cast("bigint") * F.lit(sign)).alias("n_amount"),
        (F.coalesce(F.col("amount"), F.lit(0)) * F.lit(sign)).alias("sum_cents"))


class PaymentState(KeyedStreamTables):
    """The bucketed state of the payments stream under ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        super().__init__(spark, root, {"latest": "id", "totals": "orderid"}, buckets)

    def totals(self) -> DataFrame:
        """The per-order table: ``(orderid, success_amount, n_payments)``."""
        t = self.read("totals")
        if t is None:
            t = self.spark.createDataFrame([], "orderid bigint, n_payments bigint, n_amount bigint, sum_cents bigint")
        return t.where(F.col("n_payments") > 0).select(
            "orderid",
            F.when(F.col("n_amount") > 0, (F.col("sum_cents").cast("decimal(38,0)") / F.lit(100)))
            .cast(MONEY).alias("success_amount"),
            F.col("n_payments").cast("bigint").alias("n_payments"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch; a batch at or below the last committed one is skipped."""
        if batch_id <= self.applied():
            return
        changed, latest = self.newer("latest", batch.select(*LATEST_COLUMNS), "_batched_at")
        sums = [F.sum(c).alias(c) for c in SUMS]
        deltas = _contributions(changed, 1).unionByName(
            _contributions(changed.where("old is not null").select("old.*"), -1)).groupBy("orderid").agg(*sums)
        deltas = checkpointed(self.bucketed(deltas, "orderid"))
        totals, stored = deltas.drop("bucket"), self.read("totals", self.touched(deltas))
        if stored is not None:
            totals = totals.unionByName(stored).groupBy("orderid").agg(*sums)
        written = {"latest": self.write("latest", latest, "bucket"),
                   "totals": self.write("totals", self.bucketed(totals, "orderid"), "bucket")}
        self.commit(batch_id, written)
        self.split_full_buckets(batch_id, written)
