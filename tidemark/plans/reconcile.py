"""Comparing the stored order facts with a full rebuild, and repairing them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.marts import fct_orders_unsorted
from tidemark.sources.bucketed import BucketedTable
from tidemark.storage import checkpointed


def differences(stored: DataFrame, rebuilt: DataFrame, key: list[str], value: str) -> DataFrame:
    """Keys on which two tables disagree: ``key``, ``difference``, ``stored_<value>`` and ``rebuilt_<value>``.

    ``difference`` is ``missing`` for a key that only the rebuilt table has, ``stale`` for one
    that only the stored table has, and ``value``'s name where both have it with other values.
    Nulls are equal to each other.  Both tables are stacked and grouped once, so null keys
    meet as well.
    """
    side = lambda table, name: table.select(*key, F.struct(F.col(value).alias("is")).alias(name))
    both = side(stored, "stored").unionByName(side(rebuilt, "rebuilt"), allowMissingColumns=True)
    keys = both.groupBy(*key).agg(F.max("stored").alias("stored"), F.max("rebuilt").alias("rebuilt"))
    found = F.when(F.col("stored").isNull(), "missing").when(F.col("rebuilt").isNull(), "stale")
    found = found.when(~F.col("stored.is").eqNullSafe(F.col("rebuilt.is")), value)
    named = keys.withColumn("difference", found).where("difference is not null")
    return named.select(*key, "difference", F.col("stored.is").alias(f"stored_{value}"), F.col("rebuilt.is").alias(f"rebuilt_{value}"))


def reconcile_fct_orders(target: BucketedTable, stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Report where the stored order facts differ from a full rebuild, then repair them.

    Only the buckets that hold a difference are written anew, in one commit.  A repair that
    stops before it leaves the stored table as it was; the next run finds the same differences.
    """
    rebuilt = checkpointed(fct_orders_unsorted(stg_orders, stg_payments))
    found = checkpointed(differences(target.read(), rebuilt, ["order_date", "order_id", "customer_id"], "amount"))
    target.repair(rebuilt, found)
    return found
