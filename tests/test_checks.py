import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.checks import generic
from tidemark.checks.profile import model_stats, quality_report
from tidemark.checks.suite import SuiteCheck, run_suite


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def amounts(spark):
    return spark.createDataFrame([(1, 5), (2, 0), (3, -2), (4, None), (5, 5)], "id int, amount int")


def test_generic_checks(spark):
    df = spark.createDataFrame([(1, "a", None), (1, "a", 3), (2, "b", None), (3, None, 7)], "g int, s string, v int")
    assert generic.accepted_range(df, "v", 0, 5).count() == 1
    assert _rows(generic.at_least_one(df, "v", ["g"])) == [(2, 0)]
    assert generic.at_least_one(df.where("v is null"), "v").collect()[0][0] == 0
    assert _rows(generic.not_constant(df, "s", ["g"])) == [(1, 1), (2, 1)]
    assert _rows(generic.not_null_proportion(df, "v", at_least=0.6, group_by=["g"])) == [(1, 0.5), (2, 0.0)]
    assert _rows(generic.unique_combination(df, ["g", "s"])) == [(1, "a", 2)]
    assert _rows(generic.not_accepted_values(df, "s", ["b", "zz"])) == [("b",)]
    blanks = spark.createDataFrame([("",), ("  ",), (None,), ("x",)], "t string")
    assert generic.not_empty_string(blanks, "t").count() == 2
    assert generic.not_empty_string(blanks, "t", trim_whitespace=False).count() == 1
    assert generic.expression_is_true(df, ">= 3", column_name="v").count() == 0


def test_rowcount_checks_and_failures(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    b = spark.createDataFrame([(1,), (3,), (None,)], "k int")
    eq = generic.equal_rowcount(a, b, ["k"])
    assert _rows(eq) == [(1, 2, 1, 1), (2, 1, None, None), (3, None, 1, None), (None, 1, None, None),
                         (None, None, 1, None)]
    assert generic.failures(eq, "diff_count").collect()[0][0] == 1
    fewer = generic.fewer_rows_than(a, b)
    assert _rows(fewer) == [(4, 3, 1)]
    same = generic.fewer_rows_than(b, b)
    assert same.collect()[0][2] == 1


def test_cardinality_and_equality(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "v int")
    b = spark.createDataFrame([(1,), (2,), (2,), (None,)], "w int")
    assert _rows(generic.cardinality_equality(a, "v", b, "w")) == [("a", 1, 2), ("a", 2, 1), ("b", 1, 1),
                                                                    ("b", 2, 2)]
    x = spark.createDataFrame([(1, 0.123456), (2, None)], "id int, f double")
    y = spark.createDataFrame([(1, 0.123457), (2, None), (2, None)], "id int, f double")
    assert generic.equality(x, y, precision=4).count() == 0
    assert _rows(generic.equality(x, y, precision=6)) == [("a_minus_b", 1, 0.123456), ("b_minus_a", 1, 0.123457)]


def test_mutually_exclusive_ranges(spark):
    rows = [(1, 0, 5), (1, 5, 9), (1, 8, 12), (2, 3, 3), (2, None, 4), (3, 1, 2), (3, 4, 6)]
    df = spark.createDataFrame(rows, "p int, lo int, hi int")
    allowed = generic.mutually_exclusive_ranges(df, "lo", "hi", ["p"])
    key = repr
    assert sorted(((r["p"], r["lower_bound"]) for r in allowed.collect()), key=key) == sorted(
        [(1, 5), (2, 3), (2, None)], key=key)
    required = generic.mutually_exclusive_ranges(df, "lo", "hi", ["p"], gaps="required")
    assert sorted(((r["p"], r["lower_bound"]) for r in required.collect()), key=key) == sorted(
        [(1, 0), (1, 5), (2, 3), (2, None)], key=key)
    not_allowed = generic.mutually_exclusive_ranges(df, "lo", "hi", ["p"], gaps="not_allowed",
                                                    zero_length_range_allowed=True)
    # (3, 3) is a valid zero-length range, but its next lower bound is NULL, which fails the gap rule.
    assert sorted(((r["p"], r["lower_bound"]) for r in not_allowed.collect()), key=key) == sorted(
        [(1, 5), (2, 3), (2, None), (3, 1)], key=key)


def test_recency_and_sequences(spark):
    ts = spark.createDataFrame([("a", dt.datetime(2019, 12, 31, 1)), ("b", dt.datetime(2019, 12, 29, 23)),
                                ("c", None)], "g string, t timestamp_ntz")
    stale = generic.recency(ts, "t", "day", 1, as_of=dt.datetime(2020, 1, 1), group_by=["g"])
    assert [r["g"] for r in stale.collect()] == ["b"]
    by_date = generic.recency(ts, "t", "day", 1, as_of=dt.datetime(2020, 1, 1, 0, 30), ignore_time_component=True,
                              group_by=["g"])
    assert [r["g"] for r in by_date.collect()] == ["b"]
    seq = spark.createDataFrame([(1, 2), (1, 4), (1, 8), (1, 8), (2, 5), (None, 1), (None, 2)], "g int, v int")
    bad = generic.sequential_values(seq, "v", 2, group_by=["g"], bucket=F.floor(F.col("v") / 3))
    assert _rows(bad) == [(1, 8, 4), (1, 8, 8), (None, 2, 1)]


def test_relationships_where(spark):
    child = spark.createDataFrame([(1, "ok"), (2, "cancelled"), (3, "ok"), (None, "ok"), (4, None)], "sid int, st string")
    parent = spark.createDataFrame([(1, 2019), (3, 2021), (4, 2018)], "store_id int, y int")
    out = generic.relationships_where(child, "sid", parent, "store_id", "st <> 'cancelled'", "y <= 2019")
    assert _rows(out) == [(3, None)]


def test_suite_counts_share_one_scan(spark):
    orders = spark.createDataFrame([(1, 7, "placed"), (1, None, "x"), (2, None, "shipped")],
                                   "id int, user_id int, status string")
    checks = [
        SuiteCheck("u", orders, "unique", "id"),
        SuiteCheck("nn", orders, "not_null", "user_id", warn_if="> 0", error_if="> 1"),
        SuiteCheck("av", orders, "accepted_values", "status", dict(values=["placed", "shipped"]), severity="warn"),
        SuiteCheck("nn_filtered", orders, "not_null", "user_id", where="id = 1"),
    ]
    report = run_suite(checks)
    assert _rows(report) == [("av", 1, "warn", "warn"), ("nn", 2, "error", "error"),
                             ("nn_filtered", 1, "error", "error"), ("u", 1, "error", "error")]
    aggregates = report._jdf.queryExecution().optimizedPlan().toString().count("Aggregate")
    assert aggregates <= 4  # one for the row-level checks, the unique grouping (two phases) and its count


def test_suite_mixes_modes_generic_checks_and_own_functions(spark):
    orders = spark.createDataFrame([(1, 7, "placed"), (1, None, "x"), (2, None, "x")], "id int, user_id int, status string")
    more = orders.union(orders)
    report = run_suite([
        SuiteCheck("users", orders, "not_null", "user_id"),
        SuiteCheck("pairs", orders, generic.unique_combination, config=dict(columns=["id"]), warn_if="> 0", error_if="> 5"),
        SuiteCheck("constant", orders, generic.not_constant, "status", where="id = 2"),
        SuiteCheck("size", more, generic.fewer_rows_than, config=dict(b=orders), failure_column="row_count_delta"),
        SuiteCheck("own", orders, lambda df, least: df.where(F.col("id") < least), config=dict(least=2), severity="warn"),
    ])
    assert _rows(report) == [("constant", 1, "error", "error"), ("own", 2, "warn", "warn"), ("pairs", 1, "error", "warn"),
                             ("size", 3, "error", "error"), ("users", 2, "error", "error")]


def test_model_stats_and_quality_report(spark):
    rows = [(i, None if i < 5 else i, dt.date(2019, 1, 1) + dt.timedelta(days=i), "s") for i in range(100)]
    rows.append((0, 1, None, None))
    df = spark.createDataFrame(rows, "id int, n int, d date, s string")
    stats = model_stats(df, "t", row_threshold=1000).collect()[0]
    assert (stats.row_count, stats.column_count, stats.status) == (101, 4, "small")
    assert stats.column_list == "id (int), n (int), d (date), s (string)"
    assert abs(stats.estimated_size_mb - 101 * 4 * 100 / 1048576) < 1e-12
    report = {r.check_name: (r.metric, r.outcome) for r in quality_report(
        df, ["n", "s"], "id", "d", as_of=dt.date(2019, 3, 1)).collect()}
    assert report["row_count"] == (101.0, "pass")
    assert report["null:n"] == (5.0, "warn")        # 5 of 101 is under 5%
    assert report["null:s"] == (1.0, "warn")
    assert report["duplicate:id"] == (1.0, "warn")
    assert report["date_range:d"] == (99.0, "warn")
    assert report["summary"] == (80.0, "warn")
    exact = spark.createDataFrame([(i, None if i < 5 else i) for i in range(100)], "id int, n int")
    assert {r.check_name: r.outcome for r in quality_report(exact, ["n"]).collect()}["null:n"] == "error"


def test_suite_stores_each_checks_rows(spark):
    from tidemark.sources.sinks import stored_table

    orders = spark.createDataFrame([(1, None), (1, 5), (2, None)], "id int, user_id int")
    checks = [SuiteCheck("ids", orders, "unique", "id"), SuiteCheck("users", orders, "not_null", "user_id")]
    report = {r.check_name: r.failures for r in run_suite(checks, store_failures_as="suite_test").collect()}
    assert report == {"ids": 1, "users": 2}
    assert stored_table(spark, "failures/suite_test/users").read().count() == 2
    assert stored_table(spark, "failures/suite_test/ids").read().count() == 1


def test_freshness_on_empty_and_stale_sources(spark):
    from tidemark.checks.freshness import freshness

    loads = spark.createDataFrame([(dt.datetime(2019, 12, 30, 12),)], "t timestamp_ntz")
    empty = loads.where("t is null")
    got = {r.source_table: (r.most_recent, r.stale) for r in freshness(
        [("a", loads, "t"), ("b", empty, "t")], as_of=dt.datetime(2020, 1, 2)).collect()}
    assert got == {"a": (dt.datetime(2019, 12, 30, 12), True), "b": (None, False)}
