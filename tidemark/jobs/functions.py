"""Jobs that add computed columns to whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import functions as fn
from tidemark.jobs._io import table


def cents_to_dollars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment amounts in dollars next to the raw cents."""
    p = table(spark, source_dir, "payments")
    return p.select("id", "amount", fn.cents_to_dollars("amount").alias("amount_dollars"))


def surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """A hashed key of customer, day and status for each order load."""
    o = table(spark, source_dir, "shop_orders")
    return o.select("id", fn.surrogate_key("user_id", "order_date", "status").alias("order_key"))


def safe_add(spark: SparkSession, source_dir: str) -> DataFrame:
    """A NULL-safe sum of three numeric columns of each page view."""
    v = table(spark, source_dir, "visits_web")
    return v.select("visit_id", fn.safe_add("duration_ms", "customer_id", "visit_id").alias("total"))


def safe_subtract(spark: SparkSession, source_dir: str) -> DataFrame:
    """A NULL-safe difference of subscription figures."""
    s = table(spark, source_dir, "subscriptions")
    return s.select("subscription_id",
                    fn.safe_subtract("fee_cents", F.col("customer_id") % 1000, F.lit(0)).cast("bigint").alias("diff"))


def safe_divide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each order's cents that was paid successfully."""
    p = table(spark, source_dir, "payments")
    sums = p.groupBy("orderid").agg(
        F.sum(F.when(F.col("status") == "success", F.col("amount"))).alias("success"),
        F.sum("amount").alias("total"),
    )
    return sums.select("orderid", fn.safe_divide("success", "total").cast("double").alias("share"))


def width_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment amounts placed in ten equal buckets of 0 to 1,000 dollars."""
    p = table(spark, source_dir, "payments")
    return p.select("id", "amount", fn.width_bucket("amount", 0, 100000, 10).cast("bigint").alias("bucket"))


def haversine_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distance from each ordering customer's home to the order's store.

    Spark broadcasts the stores where their size allows; the
    orders-to-customers join is a shuffle join (AQE splits a hot customer).
    """
    o = table(spark, source_dir, "shop_orders").select("id", "user_id", "store_id")
    c = table(spark, source_dir, "customers").select(F.col("id").alias("cust_id"), F.col("lat").alias("c_lat"),
                                                     F.col("lon").alias("c_lon"))
    s = table(spark, source_dir, "stores").select(F.col("store_id").alias("s_id"), F.col("lat").alias("s_lat"),
                                                  F.col("lon").alias("s_lon"))
    joined = (
        o.join(c, o["user_id"] == c["cust_id"])
        .join(s, F.col("store_id") == F.col("s_id"))
    )
    return joined.select(
        F.col("id").alias("order_id"), F.col("user_id").alias("customer_id"), "store_id",
        fn.haversine_distance("c_lat", "c_lon", "s_lat", "s_lon", "mi").alias("distance_mi"),
        fn.haversine_distance("c_lat", "c_lon", "s_lat", "s_lon", "km").alias("distance_km"),
    )


def url_host(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host of each page URL."""
    v = table(spark, source_dir, "visits_web")
    return v.select("visit_id", fn.url_host("page_url").alias("host"))


def url_path(spark: SparkSession, source_dir: str) -> DataFrame:
    """Path of each page URL."""
    v = table(spark, source_dir, "visits_web")
    return v.select("visit_id", fn.url_path("page_url").alias("path"))


def url_parameter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw values of the utm_source, utm_medium and id parameters of each page URL."""
    v = table(spark, source_dir, "visits_web")
    return v.select(
        "visit_id",
        fn.url_parameter("page_url", "utm_source").alias("utm_source"),
        fn.url_parameter("page_url", "utm_medium").alias("utm_medium"),
        fn.url_parameter("page_url", "id").alias("id_param"),
    )


def slugify(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store names as safe identifiers."""
    s = table(spark, source_dir, "stores")
    return s.select("store_id", fn.slugify("store_name").alias("slug"))
