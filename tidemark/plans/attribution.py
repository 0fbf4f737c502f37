"""First-touch attribution of order revenue to marketing sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.web import url_parameter
from tidemark.operators.windows import first_row_per_group
from tidemark.plans.marts import MONEY


def first_touches(visits_web: DataFrame, parameter: str = "utm_source") -> DataFrame:
    """``(customer_id, source)``: the lower-cased source of each customer's first tagged visit.

    Earliest ``visited_at``, ties by smallest ``visit_id``.  Runs as a
    ``min`` over a struct, so the kiosk account's many views combine before
    the shuffle.
    """
    tagged = (
        visits_web.where(F.col("customer_id").isNotNull())
        .select("customer_id", "visited_at", "visit_id", url_parameter("page_url", parameter).alias("source"))
        .where(F.col("source").isNotNull())
    )
    first = first_row_per_group(tagged, ["customer_id"], ["visited_at", "visit_id"], descending=False)
    return first.select("customer_id", F.lower("source").alias("source"))


def first_touch_attribution(visits_web: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """``(source, customers, revenue)``: customers and their order revenue per first-touch source.

    Customers with orders but no tagged visit fall under a NULL source;
    customers with a tagged visit but no orders count with revenue 0.
    """
    revenue = (
        fct_orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id").agg(F.sum("amount").alias("revenue"))
    )
    touches = first_touches(visits_web)
    joined = touches.join(revenue, "customer_id", "full")
    return joined.groupBy("source").agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
    )
