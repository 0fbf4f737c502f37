"""Streaming jobs: run a stream over a source folder until caught up, return its stored result.

``location`` is the folder of a job's stored result and checkpoint.  A job that is
given the same one again goes on where it stopped; without it, it starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.raw import table_path
from tidemark.storage import new_run_dir
from tidemark.streaming import overdue, payments, visits
from tidemark.streaming.source import parquet_stream, run_until_caught_up
from tidemark.streaming.state import StreamTables, buckets_for

# Files read into one micro-batch, so that a backlog is worked off in pieces.
FILES_PER_BATCH = 1000


def visits_stream_dedupe(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Append page views that aren't stored yet to a table, however late they come."""
    run = location or new_run_dir(spark, "visits_stream_dedupe")
    stream = parquet_stream(spark, table_path(source_dir, "visits_web"), FILES_PER_BATCH)
    writer = (stream.writeStream
              .foreachBatch(lambda df, batch_id: visits.store_batch(f"{run}/table", df, batch_id))
              .option("checkpointLocation", f"{run}/checkpoint"))
    run_until_caught_up(writer)
    found = StreamTables(spark, f"{run}/table").read("visits")
    return spark.createDataFrame([], stream.schema) if found is None else found


def visits_hourly_stream(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Hourly views and visitors per host, kept up to date per micro-batch in a table partitioned by week."""
    run = location or new_run_dir(spark, "visits_hourly_stream")
    stream = parquet_stream(spark, table_path(source_dir, "visits_web"), FILES_PER_BATCH)
    writer = (stream.writeStream
              .foreachBatch(lambda df, batch_id: visits.count_hourly_batch(f"{run}/hourly", df, batch_id))
              .option("checkpointLocation", f"{run}/checkpoint"))
    run_until_caught_up(writer)
    return visits.hourly_table(spark, f"{run}/hourly")


def payments_stream_upsert(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Successful dollars per order over the latest version of each streamed payment."""
    run = location or new_run_dir(spark, "payments_stream_upsert")
    source = table_path(source_dir, "payments")
    # Size the state's buckets from the feed (a Parquet row count reads only footers).
    state = payments.PaymentState(spark, f"{run}/state", buckets_for(spark.read.parquet(source).count()))
    writer = (parquet_stream(spark, source, FILES_PER_BATCH).writeStream
              .foreachBatch(lambda df, batch_id: state.apply(df, batch_id))
              .option("checkpointLocation", f"{run}/checkpoint"))
    run_until_caught_up(writer)
    return state.totals()


def overdue_orders_stream(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Orders that weren't paid within two days, in a list that each batch of orders or payments corrects."""
    run = location or new_run_dir(spark, "overdue_orders_stream")
    orders, paid = table_path(source_dir, "shop_orders"), table_path(source_dir, "payments")
    state = overdue.OverdueOrders(spark, f"{run}/state", buckets_for(spark.read.parquet(paid).count()))
    feed = overdue.joint_feed(parquet_stream(spark, orders, FILES_PER_BATCH), parquet_stream(spark, paid, FILES_PER_BATCH))
    run_until_caught_up(feed.writeStream.foreachBatch(lambda df, batch_id: state.apply(df, batch_id))
                        .option("checkpointLocation", f"{run}/checkpoint"))
    return state.overdue()
