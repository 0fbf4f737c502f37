"""Orders that weren't paid in time, kept up to date from the order and payment streams.

Rows may come in any order and however late, so nothing is decided by a
watermark: a batch of either stream corrects the list for the orders it touches.
Four tables in key buckets switch in one commit per batch:

* ``orders``, ``payments`` -- the current version of each order and payment.
* ``attempts`` -- per order, how many of its current payments succeeded at each
  time and how many failed.  A payment's new version adds to these counts and
  takes its old one away.
* ``overdue`` -- the list itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.marts import SUCCESS
from tidemark.storage import checkpointed
from tidemark.streaming.state import KeyedStreamTables

ORDER_COLUMNS = ["id", "user_id", "order_date", "_etl_loaded_at"]
PAYMENT_COLUMNS = ["id", "orderid", "status", "created", "_batched_at"]
OVERDUE_SCHEMA = "order_id bigint, customer_id bigint, order_date date, paid_at timestamp_ntz, failed_attempts bigint"
FAIL = "fail"
DAYS_TO_PAY = 2


def joint_feed(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Both streams as one: each row has an ``order`` or a ``payment``."""
    return orders.select(F.struct(*ORDER_COLUMNS).alias("order")).unionByName(
        payments.select(F.struct(*PAYMENT_COLUMNS).alias("payment")), allowMissingColumns=True)


def _attempts(payments: DataFrame, sign: int) -> DataFrame:
    paid = F.col("status") == F.lit(SUCCESS)
    return payments.where(F.col("orderid").isNotNull() & (paid | (F.col("status") == F.lit(FAIL)))).select(
        "orderid", paid.alias("paid"), F.when(paid, F.col("created")).alias("paid_at"), F.lit(sign).cast("bigint").alias("n"))


def overdue_orders(orders: DataFrame, attempts: DataFrame, days_to_pay: int = DAYS_TO_PAY) -> DataFrame:
    """The current ``orders`` without a successful payment before the end of their time to pay, the order's day being the first.

    A later payment is shown as ``paid_at``.  Orders without a date are left out.
    """
    per_order = attempts.groupBy("orderid").agg(
        F.min("paid_at").alias("paid_at"), F.sum(F.when(~F.col("paid"), F.col("n"))).alias("failed"))
    due = F.date_add("order_date", days_to_pay).cast("timestamp_ntz")
    return orders.join(per_order, F.col("id") == F.col("orderid"), "left").where(
        F.col("order_date").isNotNull() & (F.col("paid_at").isNull() | (F.col("paid_at") >= due))).select(
        F.col("id").alias("order_id"), F.col("user_id").alias("customer_id"), "order_date", "paid_at",
        F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed_attempts"))


class OverdueOrders(KeyedStreamTables):
    """The list of overdue orders and what it is made from, under ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        keys = {"orders": "id", "payments": "id", "attempts": "orderid", "overdue": "order_id"}
        super().__init__(spark, root, keys, buckets)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the joint feed; a batch at or below the last committed one is skipped."""
        if batch_id <= self.applied():
            return
        new_orders, orders = self.newer("orders", batch.where("order is not null").select("order.*"), "_etl_loaded_at")
        new_payments, payments = self.newer("payments", batch.where("payment is not null").select("payment.*"), "_batched_at")
        deltas = _attempts(new_payments, 1).unionByName(_attempts(new_payments.where("old is not null").select("old.*"), -1))
        counted, total = ["orderid", "paid", "paid_at"], F.sum("n").alias("n")
        deltas = checkpointed(self.bucketed(deltas.groupBy(*counted).agg(total), "orderid"))
        paid_buckets = self.touched(deltas)
        attempts, stored = deltas.drop("bucket"), self.read("attempts", paid_buckets)
        if stored is not None:
            attempts = attempts.unionByName(stored).groupBy(*counted).agg(total)
        attempts = self.bucketed(attempts.where("n > 0"), "orderid")
        written = {"orders": self.write("orders", orders, "bucket"), "payments": self.write("payments", payments, "bucket"),
                   "attempts": dict.fromkeys(paid_buckets) | self.write("attempts", attempts, "bucket")}

        touched = sorted({*self.touched(new_orders), *paid_buckets})
        current = self.read("orders", touched, written["orders"])
        written["overdue"] = dict.fromkeys(touched)
        if current is not None:
            tried = self.read("attempts", touched, written["attempts"])
            late = overdue_orders(current, deltas.drop("bucket").limit(0) if tried is None else tried)
            written["overdue"] |= self.write("overdue", self.bucketed(late, "order_id"), "bucket")
        self.commit(batch_id, written)
        self.split_full_buckets(batch_id, written)

    def overdue(self) -> DataFrame:
        """The stored list."""
        found = self.read("overdue")
        return self.spark.createDataFrame([], OVERDUE_SCHEMA) if found is None else found
