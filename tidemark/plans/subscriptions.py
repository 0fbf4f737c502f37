"""Subscribers over time, and what they buy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.periods import merged_periods


def plan_periods(subscriptions: DataFrame) -> DataFrame:
    """``(customer_id, plan, valid_from, valid_to)``: each customer's unbroken time in a plan, whatever its case."""
    return merged_periods(subscriptions.withColumn("plan", F.lower("plan")), ["customer_id", "plan"], "valid_from", "valid_to")


def subscriber_movements(subscriptions: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``(day, plan, subscribers, started, ended)`` of every plan and every day from ``start`` up to, excluding, ``end``.

    A customer is active in a plan while any of their periods in it lasts.  Starts and ends of
    unbroken periods are counted by day, and a running total of their differences gives the
    active ones, so no day is joined to the periods that span it.
    """
    periods, eve = plan_periods(subscriptions), F.lit(start - dt.timedelta(days=1))
    move = lambda day, starts, ends: F.struct(F.col(day).alias("day"), F.lit(starts).alias("starts"), F.lit(ends).alias("ends"))
    moves = periods.select("plan", F.inline(F.array(move("valid_from", 1, 0), move("valid_to", 0, 1))))
    # What happened before the first day adds up on its eve.
    moved = moves.where(F.col("day") < F.lit(end)).groupBy("plan", F.greatest("day", eve).alias("day")).agg(F.sum("starts").alias("started"), F.sum("ends").alias("ended"))
    days = F.sequence(eve, F.lit(end - dt.timedelta(days=1)))
    calendar = subscriptions.select(F.lower("plan").alias("plan")).distinct().select("plan", F.explode(days).alias("day"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    daily = calendar.join(moved, ["plan", "day"], "left").select("day", "plan", count("started").alias("started"), count("ended").alias("ended"))
    so_far = Window.partitionBy("plan").orderBy("day")
    total = daily.withColumn("subscribers", F.sum(F.col("started") - F.col("ended")).over(so_far))
    return total.where(F.col("day") >= F.lit(start)).select("day", "plan", "subscribers", "started", "ended")


def subscriber_sales_monthly(orders: DataFrame, payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """``(order_month, plan, customers, orders, revenue)``: what customers bought while in each plan, or in none (null).

    ``orders`` and ``payments`` are current rows (see ``plans.sales``).  An order counts in full under
    every plan that its customer is in on the day.
    """
    from tidemark.plans.sales import revenue_per_order, with_revenue

    dated = orders.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
    # A customer's plans on a day: orders of one customer and day share the look-up.
    days = dated.select("user_id", "order_date").distinct()
    periods = plan_periods(subscriptions)
    in_force = days.join(periods, (F.col("user_id") == F.col("customer_id")) & (F.col("valid_from") <= F.col("order_date"))
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("order_date"))))
    plans = in_force.groupBy("user_id", "order_date").agg(F.collect_set("plan").alias("plans"))
    sold = with_revenue(dated, revenue_per_order(payments)).join(plans, ["user_id", "order_date"], "left")
    by_plan = sold.select(F.trunc("order_date", "month").alias("order_month"), "user_id", "revenue", F.explode_outer("plans").alias("plan"))
    per_customer = by_plan.groupBy("order_month", "plan", "user_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
    return per_customer.groupBy("order_month", "plan").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
