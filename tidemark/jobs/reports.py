"""Jobs for sales, subscriber and activity reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs._io import table
from tidemark.plans import activity, sales, subscriptions


def _current(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return sales.current_orders(table(spark, source_dir, "shop_orders")), sales.current_payments(table(spark, source_dir, "payments"))


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly retention and revenue of customers by the month of their first order."""
    return sales.customer_cohorts(*_current(spark, source_dir))


def store_sales_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly orders and payment dollars by method of every store."""
    return sales.store_sales_monthly(*_current(spark, source_dir), table(spark, source_dir, "stores"))


def subscriber_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscribers of each plan on every day of 2018 and 2019, with who started and who ended."""
    return subscriptions.subscriber_movements(table(spark, source_dir, "subscriptions"), dt.date(2018, 1, 1), dt.date(2020, 1, 1))


def subscriber_sales_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly orders and revenue by the plan that the customer was in on the day of the order."""
    return subscriptions.subscriber_sales_monthly(*_current(spark, source_dir), table(spark, source_dir, "subscriptions"))


def active_customers_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers active per day, week and four weeks of 2018 and 2019, and who is new, back or gone."""
    return activity.active_customers_daily(
        table(spark, source_dir, "visits_web"), table(spark, source_dir, "visits_app"), dt.date(2018, 1, 1), dt.date(2019, 12, 31))


def tracking_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 longest silent stretches of the web log and of the app log."""
    return activity.tracking_gaps(table(spark, source_dir, "visits_web"), table(spark, source_dir, "visits_app"))
