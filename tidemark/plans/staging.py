"""Staging models: rename and type the raw sources, one row per raw row.

Staging is pure projection.  Nothing is filtered, trimmed or cached, so
Catalyst folds these projections into whatever reads them and prunes unused
columns down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.money import cents_to_dollars


def stg_customers(customers: DataFrame) -> DataFrame:
    """``(customer_id, first_name, last_name)``; ``id`` becomes ``customer_id``."""
    return customers.select(
        F.col("id").alias("customer_id"),
        "first_name",
        "last_name",
    )


def stg_orders(orders: DataFrame) -> DataFrame:
    """``(order_id, customer_id, order_date, status, _etl_loaded_at)``."""
    return orders.select(
        F.col("id").alias("order_id"),
        F.col("user_id").alias("customer_id"),
        "order_date",
        "status",
        "_etl_loaded_at",
    )


def stg_payments(payments: DataFrame) -> DataFrame:
    """Payments with ``amount`` in dollars (``decimal(18,2)``) and renamed columns."""
    return payments.select(
        cents_to_dollars("amount").alias("amount"),
        "created",
        "id",
        F.col("orderid").alias("order_id"),
        F.col("paymentmethod").alias("payment_method"),
        "status",
        "_batched_at",
    )
