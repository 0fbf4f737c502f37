"""The marts on a small shop built here, with answers worked out by hand."""

import datetime as dt
import hashlib
from decimal import Decimal

import pytest

from tidemark.plans import contracts, marts, staging
from tidemark.plans.incremental import refresh_fct_orders
from tidemark.storage import VersionedTable, new_run_dir

D = dt.date
T = dt.datetime


@pytest.fixture()
def shop(spark):
    customers = spark.createDataFrame([(1, "Ann", "Lee"), (2, "Bo", ""), (3, None, "Zielińska")],
                                      "id bigint, first_name string, last_name string")
    orders = spark.createDataFrame(
        [(10, 1, D(2018, 1, 1), "completed", T(2018, 1, 1, 9)),
         (11, 1, D(2018, 1, 3), "placed", T(2018, 1, 3, 9)),
         (12, 2, D(2018, 1, 3), "shipped", T(2018, 1, 3, 10))],
        "id bigint, user_id bigint, order_date date, status string, _etl_loaded_at timestamp_ntz")
    payments = spark.createDataFrame(
        [("p1", 10, "credit_card", "success", 1000, T(2018, 1, 1), T(2018, 1, 1)),
         ("p2", 10, "coupon", "success", 250, T(2018, 1, 1), T(2018, 1, 1)),
         ("p3", 11, "credit_card", "fail", 700, T(2018, 1, 3), T(2018, 1, 3))],
        "id string, orderid bigint, paymentmethod string, status string, amount bigint, "
        "created timestamp_ntz, _batched_at timestamp_ntz")
    return staging.stg_customers(customers), staging.stg_orders(orders), staging.stg_payments(payments)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_orders_pivoted(shop):
    _, _, p = shop
    assert _rows(marts.orders_pivoted(p)) == [(10, Decimal("10.00"), Decimal("2.50"), Decimal("0.00"),
                                               Decimal("0.00"))]


def test_dim_customers_counts_pairs_and_all_payments(shop):
    c, o, p = shop
    got = {r.customer_id: r for r in marts.dim_customers(c, o, p).collect()}
    assert (got[1].number_of_orders, got[1].lifetime_value) == (3, Decimal("19.50"))
    assert (got[1].first_order_date, got[1].most_recent_order_date) == (D(2018, 1, 1), D(2018, 1, 3))
    assert (got[2].number_of_orders, got[2].lifetime_value) == (1, Decimal("0.00"))
    assert (got[3].number_of_orders, got[3].lifetime_value, got[3].first_order_date) == (0, Decimal("0.00"), None)


def test_fct_orders_sums_successful_only(shop):
    _, o, p = shop
    got = [tuple(r) for r in marts.fct_orders(o, p).collect()]
    assert got == [(D(2018, 1, 3), 11, 1, None), (D(2018, 1, 3), 12, 2, None), (D(2018, 1, 1), 10, 1, Decimal("12.50"))]


def test_customer_daily_orders(spark, shop):
    _, o, _ = shop
    got = _rows(marts.customer_daily_orders(spark, o, D(2018, 1, 1), D(2018, 1, 4)))
    key = lambda c, d: hashlib.md5(f"{'' if c is None else c}-{d}".encode()).hexdigest()
    assert got == sorted([
        (key(1, "2018-01-01"), D(2018, 1, 1), 1, 1), (key(None, "2018-01-02"), D(2018, 1, 2), None, 0),
        (key(1, "2018-01-03"), D(2018, 1, 3), 1, 1), (key(2, "2018-01-03"), D(2018, 1, 3), 2, 1),
    ], key=repr)


def test_incremental_second_run_skips_late_order(spark, shop):
    _, o, p = shop
    target = VersionedTable(spark, new_run_dir(spark, "small-incremental"))
    refresh_fct_orders(target, o, p)
    late = spark.createDataFrame(
        [(13, 2, D(2018, 1, 3), "placed", T(2018, 1, 5)), (14, 3, D(2018, 1, 4), "placed", T(2018, 1, 5))],
        o.schema)
    got = _rows(refresh_fct_orders(target, o.unionByName(late), p))
    assert [r[1] for r in got if r[1] >= 13] == [14]


def test_negative_totals_and_declared_tests(spark, shop):
    c, o, p = shop
    refund = spark.createDataFrame([(Decimal("-30.00"), None, "r1", 12, "credit_card", "success", None)], p.schema)
    assert _rows(marts.negative_payment_totals(p.unionByName(refund))) == [(12, Decimal("-30.00"))]
    report = contracts.run_column_tests({
        "stg_customers": c, "stg_orders": o, "stg_payments": p,
        "dim_customers": marts.dim_customers(c, o, p), "fct_orders": marts.fct_orders_unsorted(o, p),
    })
    failing = {r.test_name: r.failures for r in report.collect() if r.status != "pass"}
    assert failing == {}
    assert report.count() == 15
    broken = o.unionByName(spark.createDataFrame([(10, 9, None, "Shipped", None)], o.schema))
    report = contracts.run_column_tests({
        "stg_customers": c, "stg_orders": broken, "stg_payments": p,
        "dim_customers": marts.dim_customers(c, o, p), "fct_orders": marts.fct_orders_unsorted(o, p),
    })
    failing = {r.test_name: r.failures for r in report.collect() if r.status != "pass"}
    assert failing == {"unique__stg_orders__order_id": 1, "relationships__stg_orders__customer_id": 1,
                       "accepted_values__stg_orders__status": 1}


def test_dim_customers_options(shop):
    c, o, p = shop
    got = {r.customer_id: r for r in marts.dim_customers(c, o, p, distinct_orders=True, successful_only=True).collect()}
    assert (got[1].number_of_orders, got[1].lifetime_value) == (2, Decimal("12.50"))


def test_incremental_lookback_picks_up_late_orders(spark, shop):
    _, o, p = shop
    target = VersionedTable(spark, new_run_dir(spark, "lookback"))
    refresh_fct_orders(target, o, p)
    late = spark.createDataFrame([(13, 2, D(2018, 1, 3), "placed", T(2018, 1, 5))], o.schema)
    got = _rows(refresh_fct_orders(target, o.unionByName(late), p, lookback_days=1))
    assert 13 in [r[1] for r in got]
