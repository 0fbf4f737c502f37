import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests.helpers import bag_diff, data_dir
from tidemark.jobs.history import customer_snapshot
from tidemark.plans import attribution, history

T = dt.datetime
D = dt.date


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_latest_orders_normalises_status(spark):
    df = spark.createDataFrame(
        [(1, 5, D(2018, 1, 1), "placed", None, T(2018, 1, 1)), (1, 5, D(2018, 1, 1), " Shipped", None, T(2018, 1, 2)),
         (2, 6, None, "cancelled", 3, T(2018, 1, 1)), (3, None, None, None, None, T(2018, 1, 1)),
         (3, None, None, None, None, T(2018, 1, 1))],
        "id bigint, user_id bigint, order_date date, status string, store_id bigint, _etl_loaded_at timestamp_ntz")
    assert _rows(history.latest_orders(df)) == [
        (1, 5, D(2018, 1, 1), "shipped", True, None, T(2018, 1, 2)),
        (2, 6, None, None, False, 3, T(2018, 1, 1)),
        (3, None, None, None, False, None, T(2018, 1, 1)),
    ]


def test_snapshot_merge_equals_full_build(spark):
    loads = spark.read.parquet(f"{data_dir('odd')}/customers.parquet")
    cut = F.lit("2019-01-01 00:00:00").cast("timestamp_ntz")
    early = history.customer_snapshot(loads.where(F.col("_etl_loaded_at") < cut))
    merged = history.merge_snapshot(early, loads.where(F.col("_etl_loaded_at") >= cut))
    full = history.customer_snapshot(loads)
    assert not bag_diff([tuple(r) for r in merged.collect()], [tuple(r) for r in full.collect()])
    current = full.where("is_current").groupBy("id").count().where("count > 1").count()
    assert current == 0


def test_subscription_overlaps(spark):
    subs = spark.createDataFrame(
        [(1, 7, "a", D(2019, 1, 1), D(2019, 1, 31)), (2, 7, "a", D(2019, 1, 31), None), (3, 7, "a", D(2019, 6, 1), None),
         (7, 6, "a", D(2019, 1, 1), D(2019, 2, 1)), (8, 6, "a", D(2019, 1, 31), D(2019, 3, 1)), (9, 6, "a", D(2019, 4, 1), D(2019, 4, 1)),
         (4, 8, "b", D(2019, 5, 1), D(2019, 4, 1)), (5, 9, "c", None, None), (6, 9, "c", D(2019, 1, 1), D(2019, 2, 1))],
        "subscription_id bigint, customer_id bigint, plan string, valid_from date, valid_to date")
    got = {r.subscription_id: r.issue for r in history.subscription_overlaps(subs).collect()}
    assert got == {2: "overlaps_next", 4: "invalid", 5: "invalid", 7: "overlaps_next", 9: "invalid"}


def test_snapshot_job_keeps_loads_seconds_apart_and_follows_its_source(spark, tmp_path):
    at = lambda second: dt.datetime(2019, 3, 1, 5, 0, second)
    schema = "id bigint, first_name string, last_name string, email string, _etl_loaded_at timestamp_ntz"

    def run(source, rows, location):
        spark.createDataFrame([(i, "a", "b", mail, when) for i, mail, when in rows], schema).write.mode("overwrite").parquet(f"{source}/customers.parquet")
        found = customer_snapshot(spark, str(source), location and str(location))
        return sorted((r.id, r.email, r.valid_from, r.is_current) for r in found.collect())

    first = [(1, "x", at(0)), (2, "y", at(25))]
    assert run(tmp_path / "s", first, tmp_path / "state") == [(1, "x", at(0), True), (2, "y", at(25), True)]
    later = [*first, (3, "late file", at(25)), (1, "z", at(50))]
    want = [(1, "x", at(0), False), (1, "z", at(50), True), (2, "y", at(25), True), (3, "late file", at(25), True)]
    assert run(tmp_path / "s", later, tmp_path / "state") == want
    assert run(tmp_path / "s", first[:1], None) == [(1, "x", at(0), True)]


def test_first_touch_attribution(spark):
    visits = spark.createDataFrame(
        [(1, 100, T(2019, 1, 2), "https://s.test/?utm_source=Mail"), (2, 100, T(2019, 1, 1), "https://s.test/a"),
         (3, 100, T(2019, 1, 3), "https://s.test/?utm_source=ads"), (4, 200, T(2019, 1, 1), "s.test/?utm_source=ads"),
         (5, None, T(2018, 1, 1), "s.test/?utm_source=zzz"), (6, 300, T(2019, 1, 1), "s.test/?utm_source=")],
        "visit_id bigint, customer_id bigint, visited_at timestamp_ntz, page_url string")
    facts = spark.createDataFrame(
        [(D(2019, 1, 5), 1, 100, Decimal("10.00")), (D(2019, 1, 6), 2, 100, None), (D(2019, 1, 6), 3, 300,
                                                                                      Decimal("4.50"))],
        "order_date date, order_id bigint, customer_id bigint, amount decimal(28,2)")
    got = _rows(attribution.first_touch_attribution(visits, facts))
    assert got == [("ads", 1, Decimal("0.00")), ("mail", 1, Decimal("10.00")), (None, 1, Decimal("4.50"))]


def test_sessions_split_on_gaps_over_thirty_minutes(spark):
    from tidemark.plans.sessions import sessionize

    rows = [
        (1, 7, T(2019, 1, 1, 23, 40), "https://A.test/x"), (2, 7, T(2019, 1, 2, 0, 10), "b.test/y"),   # 30 min: same
        (3, 7, T(2019, 1, 2, 0, 41), "c.test/"), (3, 7, T(2019, 1, 2, 0, 41), "c.test/"),                # re-delivered
        (4, 7, T(2019, 1, 2, 0, 41), "d.test/"), (5, 8, T(2019, 1, 2, 0, 0), None),
        (6, None, T(2019, 1, 2, 0, 0), "e.test/"),
    ]
    visits = spark.createDataFrame(rows, "visit_id bigint, customer_id bigint, visited_at timestamp_ntz, page_url string")
    got = _rows(sessionize(visits))
    assert got == [
        (7, T(2019, 1, 1, 23, 40), T(2019, 1, 2, 0, 10), 2, "a.test"),
        (7, T(2019, 1, 2, 0, 41), T(2019, 1, 2, 0, 41), 2, "c.test"),
        (8, T(2019, 1, 2, 0, 0), T(2019, 1, 2, 0, 0), 1, None),
    ]


def test_order_status_history_collapses_repeats(spark):
    df = spark.createDataFrame(
        [(1, "placed", T(2019, 1, 1)), (1, " Placed", T(2019, 1, 2)), (1, "shipped", T(2019, 1, 3)),
         (1, "shipped", T(2019, 1, 3)), (2, "cancelled", T(2019, 1, 1)), (2, None, T(2019, 1, 5))],
        "id bigint, status string, _etl_loaded_at timestamp_ntz")
    assert _rows(history.order_status_history(df)) == [
        (1, "placed", T(2019, 1, 1), T(2019, 1, 3), False), (1, "shipped", T(2019, 1, 3), None, True),
        (2, None, T(2019, 1, 1), None, True),
    ]
