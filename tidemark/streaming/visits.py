"""Page-view streams: de-duplication and hourly counts per host.

Stored visits tell which of a batch are new, so files may come in any order and no
visit comes too late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import hour_start
from tidemark.functions.web import url_host
from tidemark.storage import checkpointed
from tidemark.streaming.state import StreamTables

# Pieces of a week's visits, one a batch, above which they are merged.
MOST_PIECES = 16


def _week(time: str) -> Column:
    return F.coalesce(F.trunc(F.to_date(time), "week").cast("string"), F.lit("none"))


def _write_new(tables: StreamTables, batch: DataFrame, batch_id: int) -> dict[str, str]:
    """Write the batch's visits that aren't stored yet, once each; returns their places for ``commit``.

    Re-deliveries are exact copies, so only stored visits of the same weeks are
    compared.  Each batch adds partitions of its own and leaves earlier ones alone.
    """
    weeks = {r["week"] for r in batch.select(_week("visited_at").alias("week")).distinct().collect()}
    stored = tables.read("visits", [p for p in tables.partitions("visits") if p.split(".")[0] in weeks])
    new = batch.dropDuplicates(["visit_id"])
    if stored is not None:
        known = stored.select(F.col("visit_id").alias("__known"))
        new = new.join(known, F.col("visit_id").eqNullSafe(F.col("__known")), "left_anti")
    return tables.write("visits", new.withColumn("__part", F.concat(_week("visited_at"), F.lit(f".{batch_id}"))), "__part")


def _merge_pieces(tables: StreamTables) -> None:
    """Write the visits of weeks that lie in many pieces as one piece a week."""
    weeks: dict[str, list[str]] = {}
    for piece in tables.partitions("visits"):
        weeks.setdefault(piece.split(".")[0], []).append(piece)
    many = [piece for pieces in weeks.values() if len(pieces) > MOST_PIECES for piece in pieces]
    if many:
        batch = tables.applied()
        merged = tables.read("visits", many).withColumn("__part", F.concat(_week("visited_at"), F.lit(f".to{batch}")))
        tables.commit(batch, {"visits": dict.fromkeys(many) | tables.write("visits", merged, "__part")})


def store_batch(path: str, batch: DataFrame, batch_id: int) -> None:
    """Append a batch's new visits to the table under ``path``; a committed batch is skipped when it is replayed."""
    tables = StreamTables(batch.sparkSession, path)
    if batch_id > tables.applied():
        tables.commit(batch_id, {"visits": _write_new(tables, batch, batch_id)})
        _merge_pieces(tables)


def count_hourly_batch(path: str, batch: DataFrame, batch_id: int) -> None:
    """Add a batch's new visits to the stored hourly counts.

    Three tables partitioned by week lie under ``path``: ``visits`` has what was
    counted so far, so that re-deliveries are left out, ``visitors`` has the views
    of each hour, lower-cased host and customer, and ``hourly`` what follows from
    it per hour and host.  A batch writes anew only the weeks that it has new visits
    of, which are mostly the last ones.  All tables switch in one
    commit (see ``StreamTables``), and a committed batch is skipped when it is
    replayed.  Visitors are rows, so a busy host's are counted in parallel.
    """
    tables = StreamTables(batch.sparkSession, path)
    if batch_id <= tables.applied():
        return
    key = ["window_start", "host", "customer_id"]
    visits = _write_new(tables, batch.select("visit_id", "visited_at", "page_url", "customer_id"), batch_id)
    if not visits:
        tables.commit(batch_id, {})
        return
    new = checkpointed(
        batch.sparkSession.read.parquet(*visits.values()).select(hour_start("visited_at").alias("window_start"), F.lower(url_host("page_url")).alias("host"), "customer_id")
        .groupBy(*key).agg(F.count(F.lit(1)).alias("views")))
    week = _week("window_start")
    weeks = [r["week"] for r in new.select(week.alias("week")).distinct().collect()]  # weeks touched
    stored = tables.read("visitors", weeks)
    views = new if stored is None else new.unionByName(stored).groupBy(*key).agg(F.sum("views").alias("views"))
    visitors = tables.write("visitors", views.withColumn("week", week), "week")
    counts = batch.sparkSession.read.parquet(*visitors.values()).groupBy("window_start", "host").agg(
        F.sum("views").alias("views"), F.count("customer_id").alias("visitors"))
    tables.commit(batch_id, {"visits": visits, "visitors": visitors, "hourly": tables.write("hourly", counts.withColumn("week", week), "week")})
    _merge_pieces(tables)


def hourly_table(spark, path: str) -> DataFrame:
    """The stored hourly counts: ``(window_start, host, views, visitors)``."""
    found = StreamTables(spark, path).read("hourly")
    if found is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, host string, views bigint, visitors bigint")
    return found.select("window_start", "host", "views", "visitors")
