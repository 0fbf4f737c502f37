"""Jobs showing each table operator on the shop's tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import ntz_literal
from tidemark.jobs._io import table
from tidemark.operators import generators, reshape, sets
from tidemark.operators.aggregates import group_by_first
from tidemark.operators.incremental import FLOOR_DATE
from tidemark.operators.ordering import dev_limit as cap_rows
from tidemark.operators.ordering import with_row_position
from tidemark.operators.values import column_values as top_values
from tidemark.operators.values import single_value as first_cell
from tidemark.operators.windows import first_row_per_group, neighbor


def filter_predicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful card or coupon payments with a non-negative amount and a known order."""
    p = table(spark, source_dir, "payments")
    keep = (
        ((F.col("status") == "success") | F.col("status").ilike("succ%"))
        & (F.col("amount") >= 0)
        & F.col("paymentmethod").isin("credit_card", "coupon")
        & ~F.col("id").like("%0000")
        & F.col("orderid").isNotNull()
    )
    return p.where(keep)


def star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page views without agent, URL and load time, columns renamed."""
    v = table(spark, source_dir, "visits_web")
    return reshape.star(v, exclude=["USER_AGENT", "Page_URL", "_loaded_at"], prefix="w_", suffix="_v")


def nullcheck_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with empty strings as NULL."""
    return reshape.nullcheck_table(table(spark, source_dir, "customers"))


def base_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with lower-cased column names."""
    return reshape.lowercase_columns(table(spark, source_dir, "shop_orders"))


def pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment rows per status, one count column per payment method."""
    p = table(spark, source_dir, "payments")
    out = reshape.pivot(p, ["status"], "paymentmethod",
                        ["credit_card", "coupon", "bank_transfer", "gift_card", "store_credit"],
                        agg="sum", then_value=1, else_value=0, quote_identifiers=False)
    return out.select("status", *[F.col(c).cast("bigint").alias(c) for c in out.columns[1:]])


def unpivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscription plan and dates as (field_name, value) rows."""
    s = table(spark, source_dir, "subscriptions")
    return reshape.unpivot(s, exclude=["subscription_id", "customer_id"], remove=["fee_cents"])


def generate_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numbers 1..n where n is the number of distinct order ids."""
    n = table(spark, source_dir, "shop_orders").agg(F.count_distinct("id").alias("n")).first()["n"]
    return generators.generate_series(spark, n)


def date_spine(spark: SparkSession, source_dir: str, end: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """Every day from the first order day on or after 2018-01-01 up to ``end``."""
    o = table(spark, source_dir, "shop_orders")
    start = o.where(F.col("order_date") >= F.lit(dt.date(2018, 1, 1))).agg(F.min("order_date").alias("d")).first()["d"]
    if start is None:
        raise ValueError("no order dates on or after 2018-01-01")
    return generators.date_spine(spark, "day", start, end)


def join_left(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders left-joined to their payments."""
    o = table(spark, source_dir, "shop_orders").select("id", "user_id", "order_date")
    p = table(spark, source_dir, "payments").select("orderid", "amount")
    return o.join(p, o["id"] == p["orderid"], "left").select("id", "user_id", "order_date", "orderid", "amount")


def join_anti(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments whose order does not exist."""
    p = table(spark, source_dir, "payments")
    o = table(spark, source_dir, "shop_orders").select(F.col("id").alias("order_id")).distinct()
    return p.where(F.col("orderid").isNotNull()).join(o, F.col("orderid") == F.col("order_id"), "left_anti")


def join_full_outer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Web and app row counts per customer side by side."""
    w = table(spark, source_dir, "visits_web").groupBy("customer_id").agg(F.count(F.lit(1)).alias("web_rows"))
    a = table(spark, source_dir, "visits_app").groupBy(F.col("customer_id").alias("app_customer_id")) \
        .agg(F.count(F.lit(1)).alias("app_rows"))
    joined = w.join(a, w["customer_id"] == a["app_customer_id"], "full")
    return joined.select(F.coalesce("customer_id", "app_customer_id").alias("customer_id"), "web_rows", "app_rows")


def join_cross_scalar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders dated after the latest order date of loads before 2019-01-01.

    The scalar is one aggregate value fetched to the driver; comparing every
    row with it is then a plain literal filter that reaches the Parquet scan.
    """
    o = table(spark, source_dir, "shop_orders")
    mark = o.where(F.col("_etl_loaded_at") < ntz_literal(dt.datetime(2019, 1, 1))).agg(
        F.max("order_date").alias("m")).first()["m"]
    mark = FLOOR_DATE if mark is None else mark
    return o.where(F.col("order_date") > F.lit(mark)).withColumn("max_order_date", F.lit(mark))


def agg_grouped(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment figures grouped by the first two columns of a projection."""
    p = table(spark, source_dir, "payments").select("paymentmethod", "status", "amount", "created")
    return group_by_first(p, 2).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("amount").alias("n_amount"),
        F.sum("amount").alias("sum_amount"), F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"), F.min("created").alias("first_created"),
    )


def agg_having(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with more than 100 order loads."""
    o = table(spark, source_dir, "shop_orders")
    return o.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 100)


def agg_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct sessions and customers per visit day."""
    v = table(spark, source_dir, "visits_web")
    return v.groupBy(F.to_date("visited_at").alias("visit_day")).agg(
        F.count_distinct("session_id").alias("n_sessions"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def agg_conditional(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conditional payment sums and counts per order."""
    p = table(spark, source_dir, "payments")
    return p.groupBy("orderid").agg(
        F.sum(F.when(F.col("status") == "success", F.col("amount")).otherwise(F.lit(0))).alias("success_cents"),
        F.count_if(F.col("status") == "fail").alias("fail_rows"),
        F.count_if(F.col("amount").isNull()).alias("null_amount_rows"),
    )


def column_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five commonest methods of successful payments, or a default."""
    p = table(spark, source_dir, "payments")
    return top_values(p, "paymentmethod", max_records=5, default=["none"], where="status = 'success'")


def single_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders loaded within one day before the latest load.

    The latest load time is one scalar (or the default when the table is
    empty), fed to the filter as a literal.
    """
    o = table(spark, source_dir, "shop_orders")
    loaded = o.agg(F.max("_etl_loaded_at").alias("latest")).where(F.col("latest").isNotNull())
    latest = first_cell(loaded, default=dt.datetime(1900, 1, 1)).first()["value"]
    upper = ntz_literal(latest)
    lower = ntz_literal(latest - dt.timedelta(days=1))
    return o.where((F.col("_etl_loaded_at") >= lower) & (F.col("_etl_loaded_at") <= upper)).select(
        "id", "_etl_loaded_at")


def deduplicate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest load of each order (an aggregate, so hot keys combine map-side)."""
    o = table(spark, source_dir, "shop_orders")
    return first_row_per_group(o, ["id"], ["_etl_loaded_at"], descending=True)


def window_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Previous visit time of each logged-in visit.  The kiosk account's views spread over many tasks."""
    v = table(spark, source_dir, "visits_web").where(F.col("customer_id").isNotNull()) \
        .select("visit_id", "customer_id", "visited_at")
    return neighbor(v, ["customer_id"], ["visited_at", "visit_id"], "visited_at", "previous_visited_at", "previous")


def window_lead(spark: SparkSession, source_dir: str) -> DataFrame:
    """The next period start of each subscription and a last-period flag."""
    s = table(spark, source_dir, "subscriptions").select("subscription_id", "customer_id", "valid_from", "valid_to")
    order = [F.col("valid_from").asc_nulls_last(), F.col("valid_to").asc_nulls_last(), F.col("subscription_id")]
    return neighbor(s, ["customer_id"], order, "valid_from", "next_valid_from", "next", last_flag="is_last")


def sort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders numbered in a total order, newest first."""
    o = table(spark, source_dir, "shop_orders").select("id", "order_date", "_etl_loaded_at")
    order = [F.col("order_date").desc_nulls_first(), F.col("id").asc(), F.col("_etl_loaded_at").asc()]
    return with_row_position(o, order, "row_pos")


def dev_limit(spark: SparkSession, source_dir: str, target: str = "dev") -> DataFrame:
    """The first 100 orders outside production targets, all orders in production."""
    o = table(spark, source_dir, "shop_orders")
    return cap_rows(o, target, [F.col("id").asc(), F.col("_etl_loaded_at").asc()], cap=100)


def union_relations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Web views and app events in one table."""
    web = table(spark, source_dir, "visits_web")
    app = table(spark, source_dir, "visits_app")
    return sets.union_relations([("visits_web", web), ("visits_app", app)])


def union_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer sightings from web and app by position."""
    web = table(spark, source_dir, "visits_web").select("customer_id", F.col("visited_at").alias("seen_at"))
    app = table(spark, source_dir, "visits_app").select("customer_id", "occurred_at")
    return web.union(app)


def except_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Web customers never seen in the app."""
    web = table(spark, source_dir, "visits_web").select("customer_id")
    app = table(spark, source_dir, "visits_app").select("customer_id")
    return sets.except_distinct(web, app)
