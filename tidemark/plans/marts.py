"""The order marts.

Scale notes.  Payments are summed per order before they meet orders, so the
joins see at most one payment row per order; results equal the row-by-row
join because a sum over k copies of a joined row is k times the per-order
sum.  Joins are equi-joins that Catalyst plans as sort-merge or, with AQE,
broadcast when a side turns out small at run time.  The only explicit
broadcast is the calendar of ``customer_daily_orders``, whose size is the
number of days and is checked before it is used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tidemark.functions.keys import surrogate_key
from tidemark.operators.generators import date_spine

# Payment methods that get their own column in the pivoted payments model.
PAYMENT_METHODS = ("credit_card", "coupon", "bank_transfer", "gift_card")
# Payment status counted as paid.
SUCCESS = "success"

MONEY = DecimalType(28, 2)


def orders_pivoted(stg_payments: DataFrame, methods=PAYMENT_METHODS) -> DataFrame:
    """Successful payment dollars per order, one column per payment method.

    Status must equal ``'success'`` exactly.  Unlisted methods add 0 to every
    column; an order without successful payments has no row.
    """
    paid = stg_payments.where(F.col("status") == F.lit(SUCCESS))
    return paid.groupBy("order_id").agg(*[
        F.sum(F.when(F.col("payment_method") == F.lit(m), F.col("amount")).otherwise(F.lit(0)))
        .cast(MONEY).alias(f"payment_method__{m}")
        for m in methods
    ])


def payments_per_order(stg_payments: DataFrame, successful_only: bool) -> DataFrame:
    """``(order_id, n_payments, amount)`` with ``amount`` the sum of non-NULL dollars."""
    df = stg_payments
    if successful_only:
        df = df.where(F.col("status") == F.lit(SUCCESS))
    return df.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.sum("amount").alias("amount"),
    )


def dim_customers(stg_customers: DataFrame, stg_orders: DataFrame, stg_payments: DataFrame,
                  distinct_orders: bool = False, successful_only: bool = False) -> DataFrame:
    """One row per staged customer row with first and latest order date,
    order count and lifetime value.

    By default the count is of order-payment pairs (an order without
    payments counts once; each payment row of an order counts) and the
    value sums payments of any status.  ``distinct_orders`` counts distinct
    order ids instead, and ``successful_only`` sums only payments whose
    status is exactly ``'success'``.  A customer with no orders gets NULL
    dates and zero figures.
    """
    per_order = payments_per_order(stg_payments, successful_only=successful_only)
    count = (F.count_distinct("order_id") if distinct_orders
             else F.sum(F.coalesce(F.col("n_payments"), F.lit(1))))
    per_customer = (
        stg_orders.select("order_id", "customer_id", "order_date")
        .join(per_order, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("most_recent_order_date"),
            count.alias("number_of_orders"),
            F.sum("amount").alias("lifetime_value"),
        )
    )
    return stg_customers.join(per_customer, "customer_id", "left").select(
        "customer_id",
        "first_name",
        "last_name",
        "first_order_date",
        "most_recent_order_date",
        F.coalesce(F.col("number_of_orders"), F.lit(0)).cast("bigint").alias("number_of_orders"),
        F.coalesce(F.col("lifetime_value"), F.lit(0)).cast(MONEY).alias("lifetime_value"),
    )


def fct_orders(stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """One row per distinct ``(order_date, order_id, customer_id)`` with the
    summed successful payment dollars (NULL when none), newest first.

    Orders are joined to per-order payment sums and then grouped; the join's
    hash partitioning on ``order_id`` already clusters the grouping keys, so
    the grouping adds no shuffle.
    """
    return sort_fct_orders(fct_orders_unsorted(stg_orders, stg_payments))


def sort_fct_orders(df: DataFrame) -> DataFrame:
    """Newest first, NULL dates first; ties by order and customer."""
    return df.orderBy(
        F.col("order_date").desc_nulls_first(), F.col("order_id").asc_nulls_last(),
        F.col("customer_id").asc_nulls_last(),
    )


def fct_orders_unsorted(stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """``fct_orders`` without the final ordering, for building on."""
    paid = payments_per_order(stg_payments, successful_only=True).select("order_id", "amount")
    return (
        stg_orders.select("order_date", "order_id", "customer_id")
        .join(paid, "order_id", "left")
        .groupBy("order_date", "order_id", "customer_id")
        .agg(F.sum("amount").cast(MONEY).alias("amount"))
        .select("order_date", "order_id", "customer_id", "amount")
    )


def customer_daily_orders(
    spark: SparkSession,
    stg_orders: DataFrame,
    start: dt.date = dt.date(2018, 1, 1),
    end: dt.date = dt.date(2018, 4, 1),
) -> DataFrame:
    """Every day in ``[start, end)`` left-joined to order counts per customer and day.

    A day without orders gives one row with NULL customer and count 0; order
    days outside the calendar are dropped.  ``pkey`` hashes customer and day.

    The join to the calendar is an inner join on a filtered range (the
    calendar holds every day of the range) plus the calendar days that have
    no orders, found by an anti join against the distinct order days.  Both
    joins have the calendar or its subset on the build side, which is
    bounded by the number of days.
    """
    spine = date_spine(spark, "day", start, end).withColumnRenamed("date_day", "order_date")
    counts = (
        stg_orders.where((F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end)))
        .groupBy("customer_id", "order_date")
        .agg(F.count(F.lit(1)).alias("daily_order_count"))
    )
    order_days = counts.select("order_date").distinct()
    empty_days = spine.join(order_days, "order_date", "left_anti").select(
        "order_date",
        F.lit(None).cast("bigint").alias("customer_id"),
        F.lit(0).cast("bigint").alias("daily_order_count"),
    )
    rows = counts.select("order_date", "customer_id", "daily_order_count").unionByName(empty_days)
    return rows.select(
        surrogate_key("customer_id", "order_date").alias("pkey"),
        "order_date",
        "customer_id",
        F.col("daily_order_count").cast("bigint").alias("daily_order_count"),
    )


def negative_payment_totals(stg_payments: DataFrame) -> DataFrame:
    """Orders whose payments of any status sum below zero dollars."""
    return (
        stg_payments.groupBy("order_id")
        .agg(F.sum("amount").cast(MONEY).alias("total_amount"))
        .where(F.col("total_amount") < F.lit(0))
    )
