"""Jobs running the validator and the generic checks on the shop's tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.checks import audit, generic, validate
from tidemark.checks.suite import SuiteCheck, run_suite
from tidemark.jobs._io import table
from tidemark.operators.windows import first_row_per_group
from tidemark.plans import marts, quarantine, staging
from tidemark.storage import new_run_dir

# Order statuses the shop accepts.
ORDER_STATUSES = ["placed", "shipped", "completed", "returned", "return_pending"]
# A running subscription has no end.
OPEN_END = "coalesce(valid_to, date'9999-12-31')"
# Which orders must belong to which stores.
LIVE_ORDERS_OPEN_STORES = dict(from_condition="status <> 'cancelled'", to_condition="opened_on <= DATE'2019-12-31'")


def validate_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders without a customer."""
    return validate.validate(table(spark, source_dir, "shop_orders"), "not_null", "user_id")


def validate_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment ids that occur more than once, with their counts."""
    return validate.validate(table(spark, source_dir, "payments"), "unique", "id", allow_nulls=False)


def validate_positive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments whose amount is not above zero, or missing."""
    return validate.validate(table(spark, source_dir, "payments"), "positive", "amount", allow_nulls=False)


def validate_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refund-like payments: amounts below zero (NULL allowed)."""
    return validate.validate(table(spark, source_dir, "payments"), "non_negative", "amount", allow_nulls=True)


def validate_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order dates before 1900 or after 2020-01-01, or missing."""
    return validate.validate(table(spark, source_dir, "shop_orders"), "date_range", "order_date",
                             min_date=dt.date(1900, 1, 1), max_date=dt.date(2020, 1, 1), allow_nulls=False)


def validate_email_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer e-mail addresses that are not shaped like an address."""
    return validate.validate(table(spark, source_dir, "customers"), "email_format", "email")


def validate_referential_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose customer does not exist."""
    return validate.validate(table(spark, source_dir, "shop_orders"), "referential_integrity", "user_id",
                             parent=table(spark, source_dir, "customers"), parent_model="customers",
                             parent_column="id")


def validate_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order statuses outside the accepted list, or missing."""
    return validate.validate(table(spark, source_dir, "shop_orders"), "accepted_values", "status",
                             values=ORDER_STATUSES, allow_nulls=False)


def validate_custom_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscription periods that end before they start."""
    return validate.validate(table(spark, source_dir, "subscriptions"), "custom_sql",
                             validation_sql="valid_to >= valid_from", error_message="Period ends before it starts")


def validate_expression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful payments without a positive amount."""
    return validate.validate(table(spark, source_dir, "payments"), "expression_is_true",
                             expression="amount > 0", condition="status = 'success'", error_message="Bad amount")


def validate_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """The store count when it lies outside 100 to 1000."""
    return validate.validate(table(spark, source_dir, "stores"), "row_count", min_rows=100, max_rows=1000)


def check_accepted_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments whose amount lies outside 0 to 1,000,000 cents."""
    return generic.accepted_range(table(spark, source_dir, "payments"), "amount", 0, 1000000, inclusive=True)


def check_at_least_one(spark: SparkSession, source_dir: str) -> DataFrame:
    """Browser sessions in which no view was logged in."""
    return generic.at_least_one(table(spark, source_dir, "visits_web"), "customer_id", ["session_id"])


def check_cardinality_equality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids whose row count differs between orders and payments."""
    return generic.cardinality_equality(table(spark, source_dir, "shop_orders"), "id",
                                        table(spark, source_dir, "payments"), "orderid")


def check_equal_rowcount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Web and app row counts per customer, with their difference."""
    return generic.equal_rowcount(table(spark, source_dir, "visits_web"), table(spark, source_dir, "visits_app"),
                                  ["customer_id"])


def check_fewer_rows_than(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each customer has fewer app events than web views."""
    return generic.fewer_rows_than(table(spark, source_dir, "visits_app"), table(spark, source_dir, "visits_web"),
                                   ["customer_id"])


def check_expression_is_true(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page views loaded before they happened or with a negative duration."""
    return generic.expression_is_true(table(spark, source_dir, "visits_web"),
                                      "_loaded_at >= visited_at AND duration_ms >= 0")


def check_mutually_exclusive_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscription periods of a customer that are invalid or run into the next one; running ones have no end."""
    s = table(spark, source_dir, "subscriptions")
    return generic.mutually_exclusive_ranges(s, "valid_from", OPEN_END, ["customer_id"], gaps="allowed",
                                             zero_length_range_allowed=False)


def check_not_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment statuses that should never appear."""
    return generic.not_accepted_values(table(spark, source_dir, "payments"), "status", ["pending", "SUCCESS"])


def check_not_constant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose views all carry the same user agent."""
    return generic.not_constant(table(spark, source_dir, "visits_web"), "user_agent", ["customer_id"])


def check_not_empty_string(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer first names that are blank."""
    return generic.not_empty_string(table(spark, source_dir, "customers"), "first_name", trim_whitespace=True)


def check_not_null_proportion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visit days on which too few views have a referrer."""
    v = table(spark, source_dir, "visits_web").withColumn("visit_day", F.to_date("visited_at"))
    return generic.not_null_proportion(v, "referrer_url", at_least=0.55, at_most=1.0, group_by=["visit_day"])


def check_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    """App versions that have not sent events for two days before 2020-01-01."""
    return generic.recency(table(spark, source_dir, "visits_app"), "received_at", "day", 2,
                           as_of=dt.datetime(2020, 1, 1), group_by=["app_version"])


def check_relationships_where(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores of live orders that are missing among the stores opened by 2019."""
    return generic.relationships_where(table(spark, source_dir, "shop_orders"), "store_id",
                                       table(spark, source_dir, "stores"), "store_id",
                                       **LIVE_ORDERS_OPEN_STORES)


def check_sequential_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """App events per customer whose id does not follow the previous one.

    Buckets of event ids split the NULL-customer and kiosk groups over many
    tasks.
    """
    a = table(spark, source_dir, "visits_app")
    return generic.sequential_values(a, "event_id", 1, group_by=["customer_id"],
                                     bucket=F.floor(F.col("event_id") / F.lit(1 << 16)))


def check_unique_combination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment loads repeated under the same id and batch time."""
    return generic.unique_combination(table(spark, source_dir, "payments"), ["id", "_batched_at"])


def check_suite(spark: SparkSession, source_dir: str, store_failures_as: str | None = None) -> DataFrame:
    """The orders suite: unique ids, known customers, sane dates, accepted
    statuses (a warning) and present customers (warn above 0, error above 100)."""
    orders = table(spark, source_dir, "shop_orders")
    customers = table(spark, source_dir, "customers")
    checks = [
        SuiteCheck("validate_unique", orders, "unique", "id"),
        SuiteCheck("validate_referential_integrity", orders, "referential_integrity", "user_id",
                   dict(parent=customers, parent_model="customers", parent_column="id")),
        SuiteCheck("validate_date_range", orders, "date_range", "order_date",
                   dict(min_date=dt.date(1900, 1, 1), max_date=dt.date(2020, 1, 1))),
        SuiteCheck("validate_accepted_values", orders, "accepted_values", "status",
                   dict(values=ORDER_STATUSES), severity="warn"),
        SuiteCheck("validate_not_null", orders, "not_null", "user_id", warn_if="> 0", error_if="> 100"),
    ]
    return run_suite(checks, store_failures_as)


def source_audit(spark: SparkSession, source_dir: str, location: str | None = None, stop_build: bool = False) -> DataFrame:
    """Audit the raw sources before the nightly build.

    The report and all offending rows are stored at ``location``.  With ``stop_build``
    an outcome ``error`` raises ``AuditFailed`` once they are.
    """
    source = lambda name: table(spark, source_dir, name)
    payments, customers, subscriptions = source("payments"), source("customers"), source("subscriptions")
    above_zero = dict(warn_if="> 0", error_if="> 0")
    latest = first_row_per_group(customers, ["id"], ["_etl_loaded_at"], descending=True)
    negative = lambda rows: marts.negative_payment_totals(staging.stg_payments(rows))
    checks = [
        SuiteCheck("validate_unique", payments, "unique", "id", **above_zero),
        SuiteCheck("check_accepted_range", payments, generic.accepted_range, "amount", dict(min_value=0, max_value=1000000),
                   where="status = 'success'", warn_if="> 0", error_if="> 100"),
        SuiteCheck("check_mutually_exclusive_ranges", subscriptions, generic.mutually_exclusive_ranges, None,
                   dict(lower_bound="valid_from", upper_bound=OPEN_END, partition_by=["customer_id"]), **above_zero),
        SuiteCheck("check_equality", customers, generic.equality, None,
                   dict(b=latest, compare_columns=["id", "first_name", "last_name", "email"]), failure_count=generic.equality_failures(), **above_zero),
        SuiteCheck("negative_payment_totals", payments, negative, **above_zero),
        SuiteCheck("validate_email_format", customers, "email_format", "email", severity="warn", **above_zero),
        SuiteCheck("check_relationships_where", source("shop_orders"), generic.relationships_where, "store_id",
                   dict(to=source("stores"), field="store_id", **LIVE_ORDERS_OPEN_STORES), severity="warn", **above_zero),
        SuiteCheck("check_equal_rowcount", source("visits_web"), generic.equal_rowcount, None,
                   dict(b=source("visits_app"), group_by=["customer_id"]), severity="warn", failure_column="diff_count", **above_zero),
    ]
    report = audit.run_audit(checks, location)
    return (audit.require_passed(report) if stop_build else report).drop("error")


def source_quarantine(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Store clean and quarantined orders and payments apart, and list the quarantined with the rules that they break."""
    sources = (table(spark, source_dir, name) for name in ("shop_orders", "payments", "customers"))
    return quarantine.split_sources(*sources, location or new_run_dir(spark, "quarantine"))
