"""Ordered checks over the real subscriptions table against plain Python loops."""

import datetime as dt

import pandas as pd
import pytest

from tests.helpers import bag_diff, data_dir
from tidemark.checks.generic import mutually_exclusive_ranges
from tidemark.plans.history import subscription_overlaps

FAR = dt.date(9999, 12, 31)


def _subscriptions(scale):
    df = pd.read_parquet(f"{data_dir(scale)}/subscriptions.parquet")
    return [tuple(None if pd.isna(v) else v for v in r)
            for r in df[["subscription_id", "customer_id", "plan", "valid_from", "valid_to"]].itertuples(index=False)]


def _by_customer(rows, key):
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    return {c: sorted(g, key=key) for c, g in groups.items()}


def _nulls_last(v):
    return (v is None, v or FAR)


def brute_ranges(rows):
    """Failing rows of the range check with gaps allowed and zero length not allowed."""
    out = []
    for cust, g in _by_customer(rows, lambda r: (_nulls_last(r[3]), _nulls_last(r[4]))).items():
        for i, r in enumerate(g):
            lo, hi = r[3], r[4] or FAR
            last = i == len(g) - 1
            nxt = None if last else g[i + 1][3]
            size_ok = lo is not None and hi is not None and lo < hi
            gap = None if hi is None or nxt is None else hi <= nxt
            gap_ok = gap if gap is not None else last
            if not (size_ok and gap_ok):
                out.append((cust, lo, hi, nxt, last, size_ok, gap_ok))
    return out


def brute_overlaps(rows):
    out = []
    for cust, g in _by_customer(rows, lambda r: (_nulls_last(r[3]), _nulls_last(r[4]), r[0])).items():
        for i, r in enumerate(g):
            nxt = g[i + 1] if i + 1 < len(g) else None
            invalid = r[3] is None or (r[4] is not None and r[4] <= r[3])
            overlaps = nxt is not None and nxt[3] is not None and (r[4] is None or nxt[3] < r[4])
            issue = ("invalid_and_overlaps_next" if invalid and overlaps else "invalid" if invalid
                     else "overlaps_next" if overlaps else None)
            if issue:
                out.append((r[0], cust, r[2], r[3], r[4], nxt[0] if nxt else None, nxt[3] if nxt else None, issue))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_range_check_matches_loops(spark, scale):
    subs = spark.read.parquet(f"{data_dir(scale)}/subscriptions.parquet")
    got = mutually_exclusive_ranges(subs, "valid_from", "coalesce(valid_to, date'9999-12-31')", ["customer_id"])
    assert got.columns == ["customer_id", "lower_bound", "upper_bound", "next_lower_bound", "is_last_record",
                           "lower_bound_ok", "upper_bound_ok"]
    expected = brute_ranges(_subscriptions(scale))
    assert expected and not bag_diff([tuple(r) for r in got.collect()], expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_subscription_overlaps_match_loops(spark, scale):
    subs = spark.read.parquet(f"{data_dir(scale)}/subscriptions.parquet")
    got = [tuple(r) for r in subscription_overlaps(subs).collect()]
    expected = brute_overlaps(_subscriptions(scale))
    assert expected and not bag_diff(got, expected)


def test_profiled_run_logs_stats_and_quality(spark):
    from tidemark.jobs.marts import dim_customers_profiled_run

    logged = dim_customers_profiled_run(spark, data_dir("sf0.001"))
    rows = {r.check_name: (r.metric, r.outcome) for r in logged.collect()}
    assert rows["row_count"][0] == 152.0 and rows["column_count"][0] == 7.0
    assert logged.select("run_id").distinct().count() == 1
    assert {k for k in rows if k.startswith("quality:")} == {
        "quality:row_count", "quality:null:customer_id", "quality:null:first_name", "quality:null:last_name",
        "quality:duplicate:customer_id", "quality:summary"}
