"""Sales reports over the current state of orders and payments.

Orders and payments are loaded again whenever they change; the current row of each is the
latest.  Copies and re-sent rows therefore change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.windows import first_row_per_group
from tidemark.plans.marts import MONEY, SUCCESS

# Payment methods with a column of their own in the store report.
REPORTED_METHODS = ("credit_card", "bank_transfer", "coupon", "gift_card")


def current_orders(shop_orders: DataFrame) -> DataFrame:
    """The latest load of each order: ``(id, user_id, order_date, store_id)``."""
    columns = ["id", "user_id", "order_date", "store_id", "_etl_loaded_at"]
    return first_row_per_group(shop_orders.select(columns), ["id"], ["_etl_loaded_at"], descending=True).drop("_etl_loaded_at")


def current_payments(payments: DataFrame) -> DataFrame:
    """The latest version of each payment."""
    columns = ["id", "orderid", "paymentmethod", "status", "amount", "created", "_batched_at"]
    return first_row_per_group(payments.select(columns), ["id"], ["_batched_at"], descending=True)


def _dollars(cents: Column) -> Column:
    """The sum of some whole cents in dollars, 0 without any."""
    return (F.coalesce(F.sum(cents.cast("decimal(26,0)")), F.lit(0)) / 100).cast(MONEY)


def revenue_per_order(payments: DataFrame, columns: dict[str, Column] | None = None) -> DataFrame:
    """``paid_order`` and dollars paid successfully: ``revenue``, or one column for each condition given."""
    paid = payments.where((F.col("status") == SUCCESS) & F.col("orderid").isNotNull())
    wanted = {"revenue": F.lit(True)} if columns is None else columns
    return paid.groupBy(F.col("orderid").alias("paid_order")).agg(*(_dollars(F.when(condition, F.col("amount"))).alias(name) for name, condition in wanted.items()))


def with_revenue(orders: DataFrame, revenue: DataFrame) -> DataFrame:
    """Current orders with the columns of ``revenue_per_order``, 0 where nothing was paid."""
    joined = orders.join(revenue, F.col("id") == F.col("paid_order"), "left").drop("paid_order")
    return joined.fillna(0, subset=[c for c in revenue.columns if c != "paid_order"])


def customer_cohorts(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """``(cohort_month, months_since, customers, cohort_size, retention, revenue)`` of current orders and payments.

    A cohort is the customers whose first order lies in one month.  A customer's orders
    are summed by month before anything else meets, so that a busy account is one row a month.
    """
    dated = orders.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
    sold = with_revenue(dated, revenue_per_order(payments))
    monthly = sold.groupBy("user_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("revenue").alias("revenue"))
    first = monthly.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    months = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    active = monthly.join(first, "user_id").groupBy("cohort_month", months).agg(F.count(F.lit(1)).alias("customers"), F.sum("revenue").cast(MONEY).alias("revenue"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention"), "revenue")


def store_sales_monthly(orders: DataFrame, payments: DataFrame, stores: DataFrame) -> DataFrame:
    """Orders and successful payment dollars by method, per month and store, of current orders and payments.

    Web orders have no store, and orders without a date form a month of their own.
    """
    method = F.lower("paymentmethod")
    columns = {name: method == name for name in REPORTED_METHODS} | {"other_methods": ~F.coalesce(method.isin(*REPORTED_METHODS), F.lit(False))}
    sold = with_revenue(orders, revenue_per_order(payments, columns))
    report = sold.groupBy(F.trunc("order_date", "month").alias("order_month"), "store_id").agg(
        F.count(F.lit(1)).alias("orders"), *(F.sum(name).cast(MONEY).alias(name) for name in columns))
    total = sum((F.col(name) for name in columns), F.lit(0)).cast(MONEY)
    named = report.join(stores.select("store_id", "store_name"), "store_id", "left")
    return named.select("order_month", "store_id", "store_name", "orders", *columns, total.alias("revenue"))
