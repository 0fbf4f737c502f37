"""Even buckets, as-of joins, sessions and merged periods against plain Python, on made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag_diff
from tidemark.checks.generic import mutually_exclusive_ranges, sequential_values
from tidemark.operators import periods
from tidemark.operators.asof import as_of_join
from tidemark.operators.ranges import order_bucket
from tidemark.operators.windows import carry_forward, neighbor
from tidemark.plans.activity import silent_stretches

START = dt.datetime(2019, 3, 30)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def made_up_events(seed, n=2000):
    """``(id, customer, time)``: one customer has most events, many of them at one instant."""
    rng = random.Random(seed)
    return [(i, rng.choice([1, 1, 1, 2, 3, None]), START + dt.timedelta(minutes=rng.choice([0, rng.randrange(20_000)]), microseconds=rng.randrange(3))) for i in range(n)]


@pytest.mark.parametrize("order", [["at"], ["at", "id"], ["customer", "at"]])
@pytest.mark.parametrize("nulls_last", [False, True])
def test_buckets_follow_the_order_and_are_even(spark, order, nulls_last):
    df = spark.createDataFrame(made_up_events(1), "id bigint, customer int, at timestamp_ntz")
    bucketed = df.withColumn("bucket", order_bucket(df, order, nulls_last, rows_per_bucket=100))
    rows = bucketed.orderBy(*(F.col(c).asc_nulls_last() if nulls_last else F.col(c) for c in order)).collect()
    assert [r["bucket"] for r in rows] == sorted(r["bucket"] for r in rows) and len({r["bucket"] for r in rows}) > 5
    if "id" in order:
        assert max(sum(r["bucket"] == b for r in rows) for b in range(20)) < 400
    assert order_bucket(df, order) is None


@pytest.mark.parametrize("groups", [[], ["customer"]])
@pytest.mark.parametrize("direction", ["previous", "next"])
def test_neighbours_over_even_buckets_equal_the_plain_window(spark, groups, direction):
    df = spark.createDataFrame(made_up_events(2), "id bigint, customer int, at timestamp_ntz")
    found = [neighbor(df, groups, ["at", "id"], "id", "near", direction, last_flag="last", nulls_last=True, rows_per_bucket=size) for size in (90, None)]
    assert _rows(found[0]) == _rows(found[1])
    carried = [carry_forward(df.withColumn("even", F.when(F.col("id") % 9 == 0, F.col("id"))), groups, ["at", "id"], "even", "last", rows_per_bucket=size) for size in (90, None)]
    assert _rows(carried[0]) == _rows(carried[1])


def test_ordered_checks_split_large_tables(spark, monkeypatch):
    monkeypatch.setattr("tidemark.operators.ranges.ROWS_PER_BUCKET", 100)
    ids = spark.createDataFrame([(i,) for i in range(1000) if i % 250], "id bigint")
    assert _rows(sequential_values(ids, "id")) == [(251, 249), (501, 499), (751, 749)]
    ranges = spark.createDataFrame([(i, i + 1 + (i == 500)) for i in range(1000)], "lo int, hi int")
    assert [r["lower_bound"] for r in mutually_exclusive_ranges(ranges, "lo", "hi").collect()] == [500]


@pytest.mark.parametrize("size", [150, None])
def test_as_of_join_takes_the_latest_earlier_row(spark, size):
    events = made_up_events(3)
    logins = [(i, device, at) for i, device, at in made_up_events(4, 300)] + [(900, 2, None)]
    left = spark.createDataFrame(events, "id bigint, device int, at timestamp_ntz")
    right = spark.createDataFrame([(i, device, at, i * 10) for i, device, at in logins], "login bigint, device int, since timestamp_ntz, owner bigint")
    expected = []
    for i, device, at in events:
        earlier = [(since, login) for login, own, since in logins if own == device and device is not None and since is not None and since <= at]
        expected.append((i, device, at, max(earlier)[1] * 10 if earlier else None))
    found = as_of_join(left, right, ["device"], "at", "since", ["owner"], ["login"], rows_per_bucket=size)
    assert found.columns == ["id", "device", "at", "owner"] and not bag_diff(_rows(found), expected)


@pytest.mark.parametrize("size", [40, None])
def test_sessions_go_on_over_buckets(spark, size):
    events = made_up_events(5, 1500) + [(i, 9, START + dt.timedelta(minutes=30 * i)) for i in range(400)]  # the last is one long session
    last, expected = {}, []
    for i, customer, at in sorted(events, key=lambda e: (e[1] or 0, e[2])):
        if customer in last and at - last[customer][2] <= dt.timedelta(minutes=30):
            last[customer][2:] = [at, last[customer][3] + 1, min(last[customer][4], i)]
        else:
            last[customer] = [customer, at, at, 1, i]
            expected.append(last[customer])
    df = spark.createDataFrame([*events, (5000, 1, None)], "id bigint, customer int, at timestamp_ntz")
    measures = {"n": (F.count("*"), F.sum), "least": (F.min("id"), F.min)}
    found = periods.sessions(df, ["customer"], "at", 30, measures, rows_per_bucket=size)
    assert not bag_diff(_rows(found), [tuple(e) for e in expected])


def test_tasks_of_sessions_do_not_grow_with_the_table(spark):
    made = [(i % 2 * (i % 500), START + dt.timedelta(hours=i)) for i in range(6000)]  # made-up events, each a session; half are of one customer
    df = spark.createDataFrame(made, "customer int, at timestamp_ntz")
    found = periods.sessions(df, ["customer"], "at", 30, {"n": (F.count("*"), F.sum)}, rows_per_bucket=300)
    tasks = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 6000 and max(tasks) <= 900


def test_merged_periods_cover_the_same_days(spark):
    rng, day = random.Random(6), lambda n: None if n is None else dt.date(2018, 1, 1) + dt.timedelta(days=n)
    made = [(rng.randrange(9), rng.choice([None, *range(60)]), rng.choice([None, *range(60)])) for _ in range(60)] + [(20, 1, 5), (20, 5, 7), (20, 8, 8), (20, 9, 3)]
    df = spark.createDataFrame([(k, day(a), day(b)) for k, a, b in made], "k int, since date, until date")
    found = periods.merged_periods(df, ["k"], "since", "until").collect()
    covered = lambda rows: {(k, n) for k, a, b in rows if a is not None for n in range(100) if a <= day(n) and (b is None or day(n) < b)}
    assert covered(found) == covered([(k, day(a), day(b)) for k, a, b in made])
    for a in found:  # no two touch
        assert all(a is b or a["k"] != b["k"] or (a["until"] or dt.date.max) < b["since"] or (b["until"] or dt.date.max) < a["since"] for b in found)
    assert sum(r["k"] == 20 for r in found) == 1


def test_silent_stretches_over_buckets(spark):
    df = spark.createDataFrame(made_up_events(7), "id bigint, customer int, at timestamp_ntz")
    times = sorted({at for _, _, at in made_up_events(7)})
    gaps = sorted(((b - a, a) for a, b in zip(times, times[1:])), key=lambda g: (-g[0], g[1]))[:10]
    found = silent_stretches(df, "at", 10, rows_per_bucket=100).orderBy("gap_rank").collect()
    assert [(r["gap_end"] - r["gap_start"], r["gap_start"]) for r in found] == gaps
