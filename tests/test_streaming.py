"""Streams fed several files, one per micro-batch, against their SQL over the whole table."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_matches_sql, data_dir
from tidemark.jobs import reference_sql, streams
from tidemark.storage import new_run_dir
from tidemark.streaming import overdue, payments, visits
from tidemark.streaming import state as state_tables
from tidemark.streaming.source import parquet_stream, run_until_caught_up
from tidemark.streaming.state import StreamTables


def _split(src_file: str, n_parts: int, order_by: str) -> str:
    """Write a table as ``n_parts`` files in arrival order, with increasing modification times."""
    folder = tempfile.mkdtemp(prefix="feed-")
    table = pq.read_table(src_file).sort_by(order_by)
    step = -(-table.num_rows // n_parts)
    for i in range(n_parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


@pytest.mark.parametrize("scale", ["odd"])
def test_payments_upsert_over_many_batches(spark, scale):
    src = data_dir(scale)
    feed = _split(f"{src}/payments.parquet", 5, "_batched_at")
    run = new_run_dir(spark, "test-pay")
    state = payments.PaymentState(spark, f"{run}/state", buckets=8)
    writer = (parquet_stream(spark, feed, max_files_per_trigger=1).writeStream
              .foreachBatch(lambda df, b: state.apply(df, b))
              .option("checkpointLocation", f"{run}/ck"))
    run_until_caught_up(writer)
    assert state.applied() >= 4
    assert_matches_sql(state.totals(), reference_sql("payments_stream_upsert"), src)
    # A replayed batch id is recognised and skipped.
    state.apply(spark.read.parquet(feed), 0)
    assert_matches_sql(state.totals(), reference_sql("payments_stream_upsert"), src)


@pytest.mark.parametrize("writes", [1, 2])
def test_payments_batch_stopped_after_a_write_runs_again(spark, monkeypatch, writes):
    """A batch stopped before its commit leaves the tables as they were, and counts once when it runs again."""
    src = data_dir("odd")
    feed = _split(f"{src}/payments.parquet", 3, "_batched_at")
    batches = [spark.read.parquet(os.path.join(feed, name)) for name in sorted(os.listdir(feed))]
    state = payments.PaymentState(spark, new_run_dir(spark, "test-pay-replay"), buckets=4)
    for i, batch in enumerate(batches[:-1]):
        state.apply(batch, i)
    before, done, write = sorted(map(str, state.totals().collect())), [], state.write

    def stopped(*args):
        write(*args)
        done.append(args[0])
        if len(done) == writes:
            raise RuntimeError("stopped")
        return {}

    monkeypatch.setattr(state, "write", stopped)
    with pytest.raises(RuntimeError):
        state.apply(batches[-1], len(batches) - 1)
    assert sorted(map(str, state.totals().collect())) == before
    monkeypatch.undo()
    state.apply(batches[-1], len(batches) - 1)
    assert_matches_sql(state.totals(), reference_sql("payments_stream_upsert"), src)


@pytest.mark.parametrize("job", [streams.payments_stream_upsert, streams.overdue_orders_stream, streams.visits_hourly_stream, streams.visits_stream_dedupe])
def test_a_stream_job_goes_on_in_its_location(spark, job):
    src, location = data_dir("sf0.001"), new_run_dir(spark, "test-location")
    for _ in range(2):  # the second run finds nothing new
        assert_matches_sql(job(spark, src, location=location), reference_sql(job.__name__), src)


@pytest.mark.parametrize("job", [streams.visits_hourly_stream, streams.visits_stream_dedupe])
def test_no_visit_is_too_late(spark, monkeypatch, job):
    """Files whose modification times run against their arrival order lose nothing."""
    src, feed = data_dir("odd"), tempfile.mkdtemp(prefix="late-")
    os.rename(_split(f"{src}/visits_web.parquet", 4, "_loaded_at"), f"{feed}/visits_web.parquet")
    for i, name in enumerate(sorted(os.listdir(f"{feed}/visits_web.parquet"))):
        os.utime(f"{feed}/visits_web.parquet/{name}", (1_700_000_000 - i, 1_700_000_000 - i))
    monkeypatch.setattr(streams, "FILES_PER_BATCH", 1)
    assert_matches_sql(job(spark, feed), reference_sql(job.__name__), src)


def test_hourly_counts_follow_the_wall_clock_in_a_half_hour_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        found = streams.visits_hourly_stream(spark, data_dir("sf0.001"))
        assert found.count() == found.select("window_start", "host").distinct().count()
        assert_matches_sql(found, reference_sql("visits_hourly_stream"), data_dir("sf0.001"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("scale", ["odd"])
def test_hourly_counts_over_many_batches(spark, scale):
    src = data_dir(scale)
    feed = _split(f"{src}/visits_web.parquet", 4, "_loaded_at")
    run = new_run_dir(spark, "test-hourly")
    stream = parquet_stream(spark, feed, max_files_per_trigger=1)
    writer = (stream.writeStream
              .foreachBatch(lambda df, b: visits.count_hourly_batch(f"{run}/hourly", df, b))
              .option("checkpointLocation", f"{run}/ck"))
    run_until_caught_up(writer)
    assert_matches_sql(visits.hourly_table(spark, f"{run}/hourly"), reference_sql("visits_hourly_stream"), src)


def test_stored_visits_stay_in_few_pieces(spark, monkeypatch):
    """Many small batches, with re-deliveries, and a restart that finds nothing new."""
    monkeypatch.setattr(visits, "MOST_PIECES", 2)
    src = data_dir("odd")
    feed = _split(f"{src}/visits_web.parquet", 5, "visit_id")
    run = new_run_dir(spark, "test-dedupe")
    for _ in range(2):
        stream = parquet_stream(spark, feed, max_files_per_trigger=1)
        run_until_caught_up(stream.writeStream.foreachBatch(lambda df, b: visits.store_batch(f"{run}/table", df, b))
                            .option("checkpointLocation", f"{run}/ck"))
    tables = StreamTables(spark, f"{run}/table")
    weeks = [piece.split(".")[0] for piece in tables.partitions("visits")]
    assert max(map(weeks.count, weeks)) <= 2
    assert_matches_sql(tables.read("visits"), reference_sql("visits_stream_dedupe"), src)


def test_full_payment_buckets_are_split(spark, monkeypatch):
    monkeypatch.setattr(state_tables, "ROWS_PER_BUCKET", 100)
    src = data_dir("odd")
    feed = _split(f"{src}/payments.parquet", 3, "_batched_at")
    state = payments.PaymentState(spark, new_run_dir(spark, "test-pay-split"), buckets=2)
    for i, name in enumerate(sorted(os.listdir(feed))):
        state.apply(spark.read.parquet(os.path.join(feed, name)), i)
    assert state.buckets == 16 and state.applied() == 2
    assert_matches_sql(state.totals(), reference_sql("payments_stream_upsert"), src)


def test_overdue_orders_whatever_arrives_first(spark, monkeypatch):
    """Small batches of both tables, the latest first, with buckets split, replayed batches and rows sent again."""
    monkeypatch.setattr(state_tables, "ROWS_PER_BUCKET", 200)
    src = data_dir("odd")
    feeds = [_split(f"{src}/{table}.parquet", 3, time) for table, time in (("shop_orders", "_etl_loaded_at"), ("payments", "_batched_at"))]
    parts = [[spark.read.parquet(os.path.join(feed, name)) for name in sorted(os.listdir(feed), reverse=True)] for feed in feeds]
    state = overdue.OverdueOrders(spark, new_run_dir(spark, "test-overdue"), buckets=2)
    batches = [overdue.joint_feed(orders.limit(0) if i % 2 else orders, paid if i % 2 else paid.limit(0))
               for orders, paid in zip(*parts) for i in (0, 1)]
    for i, batch in enumerate([*batches, batches[0], batches[-1]]):
        state.apply(batch, i)
        state.apply(batch, i)
    assert state.buckets > 2
    assert_matches_sql(state.overdue(), reference_sql("overdue_orders_stream"), src)


def test_a_late_delivery_of_a_payment_in_time_clears_its_order(spark):
    at = lambda day, hour=0: dt.datetime(2020, 1, day, hour)
    orders = spark.createDataFrame([(1, 7, at(1).date(), at(1)), (2, 8, at(1).date(), at(1)), (3, 9, None, at(1))],
                                   "id bigint, user_id bigint, order_date date, _etl_loaded_at timestamp_ntz")
    payment = lambda *rows: spark.createDataFrame(list(rows), "id string, orderid bigint, status string, created timestamp_ntz, _batched_at timestamp_ntz")
    state = overdue.OverdueOrders(spark, new_run_dir(spark, "test-late"), buckets=2)
    listed = lambda: sorted((r["order_id"], r["paid_at"], r["failed_attempts"]) for r in state.overdue().collect())
    state.apply(overdue.joint_feed(orders, payment(("a", 1, "fail", at(1), at(1)), ("b", 2, "success", at(3), at(3)))), 0)
    assert listed() == [(1, None, 1), (2, at(3), 0)]
    state.apply(overdue.joint_feed(orders.limit(0), payment(("c", 1, "success", at(2, 23), at(9)))), 1)
    assert listed() == [(2, at(3), 0)]
    # The payment turns out to belong to the other order.
    state.apply(overdue.joint_feed(orders.limit(0), payment(("c", 2, "success", at(2, 23), at(10)))), 2)
    assert listed() == [(1, None, 1)]
