"""Bucketed tables and the reconciliation of the order facts, on made-up rows."""

import pytest

from tests.helpers import bag_diff, data_dir
from tidemark.jobs.marts import staged
from tidemark.operators.incremental import RepeatedKeyError
from tidemark.plans.incremental import refresh_fct_orders
from tidemark.plans.marts import fct_orders_unsorted
from tidemark.plans.reconcile import differences, reconcile_fct_orders
from tidemark.sources.bucketed import BucketedTable
from tidemark.storage import new_run_dir

ROWS = "id bigint, name string, amount int"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _table(spark, **options):
    return BucketedTable(spark, new_run_dir(spark, "bucketed"), ["id"], **options)


def test_merge_rewrites_only_touched_buckets_and_keeps_old_versions(spark):
    table = _table(spark, rows_per_bucket=10)
    first = [(i, f"n{i}", i) for i in range(200)]
    table.write(spark.createDataFrame(first, ROWS))
    before = table.layout()["places"]
    assert len(before) > 10
    table.merge(spark.createDataFrame([(5, "x", None), (900, "new", 1)], ROWS), ["amount"])
    after = table.layout()["places"]
    assert 1 <= sum(before.get(b) != place for b, place in after.items()) <= 2
    assert _rows(table.read()) == sorted([r if r[0] != 5 else (5, "n5", None) for r in first] + [(900, "new", 1)], key=repr)
    assert _rows(table.read(1)) == sorted(first, key=repr)
    with pytest.raises(RepeatedKeyError):
        table.merge(spark.createDataFrame([(5, "x", 1), (5, "y", 2)], ROWS))
    assert table.current_version() == 2 == table.merge(spark.createDataFrame([], ROWS))


def test_full_buckets_are_split(spark):
    table = _table(spark, rows_per_bucket=20)
    table.write(spark.createDataFrame([(0, "a", 0)], ROWS))
    table.merge(spark.createDataFrame([(i, "b", i) for i in range(300)], ROWS))
    assert table.layout()["buckets"] >= 8 and table.read().count() == 300


def test_empty_tables_keep_their_columns(spark):
    table = _table(spark)
    table.write(spark.createDataFrame([], ROWS))
    assert table.read().columns == ["id", "name", "amount"] and table.read().count() == 0
    table.merge(spark.createDataFrame([(1, None, None)], ROWS))
    assert _rows(table.read()) == [(1, None, None)]


def test_differences_treat_nulls_as_equal(spark):
    stored = spark.createDataFrame([(None, "a", 1), (2, "a", None), (3, None, None), (4, "a", 1)], ROWS)
    rebuilt = spark.createDataFrame([(None, "a", 1), (2, "a", 5), (3, None, None), (5, "a", None)], ROWS)
    assert _rows(differences(stored, rebuilt, ["id", "name"], "amount")) == [
        (2, "a", "amount", None, 5), (4, "a", "stale", 1, None), (5, "a", "missing", None, None)]


def test_reconciled_facts_equal_the_rebuild_even_after_a_stop(spark, monkeypatch):
    _, orders, payments = staged(spark, data_dir("sf0.001"))
    table = BucketedTable(spark, new_run_dir(spark, "facts"), ["order_id"], rows_per_bucket=50)
    cut = "_etl_loaded_at < timestamp_ntz'2019-07-01 00:00:00'"
    refresh_fct_orders(table, orders.where(cut), payments)
    refresh_fct_orders(table, orders, payments)
    stored = _rows(table.read())

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("tidemark.sources.bucketed.write_text", stop)
        reconcile_fct_orders(table, orders, payments)
    assert _rows(table.read()) == stored
    found = reconcile_fct_orders(table, orders, payments)
    assert found.count() > 0 and {r["difference"] for r in found.collect()} <= {"missing", "stale", "amount"}
    assert not bag_diff(_rows(table.read()), _rows(fct_orders_unsorted(orders, payments)))
    version = table.current_version()
    assert reconcile_fct_orders(table, orders, payments).count() == 0 and table.current_version() == version
