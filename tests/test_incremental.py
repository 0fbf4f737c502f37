import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.brute_force import replay_fct_orders as brute_replay
from tests.helpers import bag_diff, data_dir
from tidemark.functions.time import ntz_literal
from tidemark.jobs.marts import staged
from tidemark.operators.incremental import RepeatedKeyError, merge_by_key
from tidemark.plans import incremental
from tidemark.plans.incremental import fct_orders_as_of, refresh_fct_orders, replay_fct_orders, replayed_days
from tidemark.storage import VersionedTable, new_run_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replay_commits_every_day_as_one_refresh_would(spark, scale):
    src = data_dir(scale)
    _, orders, payments = staged(spark, src)
    target = VersionedTable(spark, new_run_dir(spark, "replay"))
    got = [tuple(r) for r in replay_fct_orders(target, orders, payments).collect()]
    raw_orders, raw_payments = pd.read_parquet(f"{src}/shop_orders.parquet"), pd.read_parquet(f"{src}/payments.parquet")
    expected = brute_replay(raw_orders, raw_payments)
    assert not bag_diff(got, expected), bag_diff(got, expected)
    days = replayed_days(target)
    for day in (days[0], days[1], days[len(days) // 2], days[-1]):
        until = brute_replay(raw_orders[raw_orders["_etl_loaded_at"].dt.date <= day], raw_payments)
        committed = [tuple(r) for r in fct_orders_as_of(target, day).collect()]
        assert not bag_diff(committed, until), (day, bag_diff(committed, until))


def test_replay_resumes_after_last_committed_day(spark):
    src = data_dir("sf0.001")
    _, orders, payments = staged(spark, src)
    root = new_run_dir(spark, "replay-resume")
    early = orders.where(F.col("_etl_loaded_at") < ntz_literal(dt.datetime(2019, 1, 1)))
    replay_fct_orders(VersionedTable(spark, root), early, payments)
    table = VersionedTable(spark, root)
    first_days = replayed_days(table)
    resumed = replay_fct_orders(table, orders, payments)
    whole = VersionedTable(spark, new_run_dir(spark, "replay-full"))
    full = replay_fct_orders(whole, orders, payments)
    assert replayed_days(table) == replayed_days(whole) and replayed_days(table)[:len(first_days)] == first_days
    assert not bag_diff([tuple(r) for r in resumed.collect()], [tuple(r) for r in full.collect()])


def test_replay_stopped_before_the_last_write_goes_on(spark, monkeypatch):
    src = data_dir("sf0.001")
    _, orders, payments = staged(spark, src)
    early = orders.where(F.col("_etl_loaded_at") < ntz_literal(dt.datetime(2019, 1, 1)))
    target, write = VersionedTable(spark, new_run_dir(spark, "replay-stop")), VersionedTable.write

    def stop_at_second(self, *args, **kwargs):
        if self.exists():
            raise InterruptedError
        return write(self, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "write", stop_at_second)
        replay_fct_orders(target, early, payments)
    got = [tuple(r) for r in replay_fct_orders(target, orders, payments).collect()]
    expected = brute_replay(pd.read_parquet(f"{src}/shop_orders.parquet"), pd.read_parquet(f"{src}/payments.parquet"))
    assert not bag_diff(got, expected)


def test_replay_stopped_between_two_days_keeps_the_days_before(spark, monkeypatch):
    src = data_dir("sf0.001")
    _, orders, payments = staged(spark, src)
    raw_orders, raw_payments = pd.read_parquet(f"{src}/shop_orders.parquet"), pd.read_parquet(f"{src}/payments.parquet")
    target, commit, commits = VersionedTable(spark, new_run_dir(spark, "replay-days")), incremental.make_folder, []

    def stop_at_tenth(session, path):
        if len(commits) == 9:
            raise InterruptedError
        commits.append(commit(session, path))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "make_folder", stop_at_tenth)
        replay_fct_orders(target, orders, payments)
    loads = sorted(set(raw_orders["_etl_loaded_at"].dt.date))
    assert replayed_days(target) == loads[:10]  # the first build and nine days
    until = brute_replay(raw_orders[raw_orders["_etl_loaded_at"].dt.date <= loads[9]], raw_payments)
    assert not bag_diff([tuple(r) for r in fct_orders_as_of(target, loads[9]).collect()], until)
    got = [tuple(r) for r in replay_fct_orders(target, orders, payments).collect()]
    assert not bag_diff(got, brute_replay(raw_orders, raw_payments)) and replayed_days(target) == loads


def test_refresh_twice_changes_nothing(spark):
    src = data_dir("sf0.001")
    _, orders, payments = staged(spark, src)
    target = VersionedTable(spark, new_run_dir(spark, "refresh"))
    cut = dt.datetime(2019, 7, 1)
    refresh_fct_orders(target, orders.where(F.col("_etl_loaded_at") < ntz_literal(cut)),
                       payments.where(F.col("_batched_at") < ntz_literal(cut)))
    once = [tuple(r) for r in refresh_fct_orders(target, orders, payments).collect()]
    twice = [tuple(r) for r in refresh_fct_orders(target, orders, payments).collect()]
    assert not bag_diff(once, twice)
    assert target.current_version() == 3


def test_merge_updates_to_null_and_inserts(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "id bigint, name string, amount bigint")
    delta = spark.createDataFrame([(2, "x", None), (3, "c", 30)], "id bigint, name string, amount bigint")
    merged = merge_by_key(target, delta, ["id"], ["amount"])
    assert sorted(tuple(r) for r in merged.collect()) == [(1, "a", 10), (2, "b", None), (3, "c", 30)]


def test_refresh_rejects_repeated_keys_and_keeps_target(spark):
    target = VersionedTable(spark, new_run_dir(spark, "repeat"))
    orders = spark.createDataFrame(
        [(1, 7, dt.date(2018, 1, 1), "placed", dt.datetime(2018, 1, 1)),
         (2, 7, dt.date(2018, 1, 5), "placed", dt.datetime(2018, 1, 5)),
         (2, 8, dt.date(2018, 1, 5), "placed", dt.datetime(2018, 1, 6))],
        "order_id bigint, customer_id bigint, order_date date, status string, _etl_loaded_at timestamp_ntz")
    payments = spark.createDataFrame([], "amount decimal(18,2), created timestamp_ntz, id string, order_id bigint, "
                                         "payment_method string, status string, _batched_at timestamp_ntz")
    refresh_fct_orders(target, orders.where("order_id = 1"), payments)
    with pytest.raises(RepeatedKeyError):
        refresh_fct_orders(target, orders, payments)
    assert [tuple(r)[1] for r in target.read().collect()] == [1]


def test_replay_job_resumes_and_matches_loops(spark):
    from tidemark.jobs.marts import fct_orders_replay

    src = data_dir("sf0.001")
    location = new_run_dir(spark, "replay-job")
    first = [tuple(r) for r in fct_orders_replay(spark, src, location).collect()]
    again = [tuple(r) for r in fct_orders_replay(spark, src, location).collect()]
    expected = brute_replay(pd.read_parquet(f"{src}/shop_orders.parquet"), pd.read_parquet(f"{src}/payments.parquet"))
    assert not bag_diff(first, expected) and not bag_diff(again, expected)


def test_replay_goes_on_once_a_repeated_order_is_corrected(spark):
    day = lambda n: dt.datetime(2018, 1, n)
    rows = [(1, 7, day(1).date(), "placed", day(1)), (2, 7, day(5).date(), "placed", day(5)), (2, 8, day(5).date(), "placed", day(5)),
            (3, 7, day(6).date(), "placed", day(6))]
    schema = "order_id bigint, customer_id bigint, order_date date, status string, _etl_loaded_at timestamp_ntz"
    payments = spark.createDataFrame([], "amount decimal(18,2), created timestamp_ntz, id string, order_id bigint, "
                                         "payment_method string, status string, _batched_at timestamp_ntz")
    target = VersionedTable(spark, new_run_dir(spark, "corrected"))
    run = lambda loads: sorted(r["order_id"] for r in replay_fct_orders(target, spark.createDataFrame(loads, schema), payments).collect())
    assert run(rows) == [1] and run(rows) == [1]
    assert run([r for r in rows if r[1] == 7]) == [1, 2, 3]
