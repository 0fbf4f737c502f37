"""Stored tables of a stream, of which a micro-batch replaces what it changes all at once."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.windows import first_row_per_group
from tidemark.storage import checkpointed, list_subdirs, path_exists, read_text, write_text

# Buckets of keyed tables at first, if none are given.
DEFAULT_BUCKETS = 64
# Rows per bucket aimed at; once the buckets of a batch hold twice as many, all are split.
ROWS_PER_BUCKET = 1_000_000


def buckets_for(rows: int) -> int:
    """Bucket count for a state of about ``rows`` rows."""
    return max(1, -(-int(rows) // ROWS_PER_BUCKET))


class StreamTables:
    """Partitioned Parquet tables under one folder, changed by one commit per micro-batch.

    A batch writes the partitions that it changes to new folders and then commits
    a small file that says where each partition of each table lies.  Until then
    readers see the tables as the last batch left them, so a batch that was
    stopped anywhere can simply run again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _committed(self) -> dict:
        commits = [int(name) for name in list_subdirs(self.spark, f"{self.root}/commits")]
        for number in sorted(commits, reverse=True):
            if path_exists(self.spark, f"{self.root}/commits/{number}/_SUCCESS"):
                return json.loads(read_text(self.spark, f"{self.root}/commits/{number}/state"))
        return {"batch": -1, "tables": {}}

    def applied(self) -> int:
        """The last committed batch, or -1."""
        return self._committed()["batch"]

    def partitions(self, table: str) -> list[str]:
        """The values of the table's partition column."""
        return list(self._committed()["tables"].get(table, {}))

    def read(self, table: str, partitions: list[str] | None = None, written: dict[str, str | None] | None = None) -> DataFrame | None:
        """The table, or some of its partitions; None if there is nothing of them.

        ``written`` has places that the running batch hasn't committed yet.  The
        partition column itself is left out.
        """
        places = self._committed()["tables"].get(table, {}) | (written or {})
        paths = [path for value, path in places.items() if path and (partitions is None or value in partitions)]
        return self.spark.read.parquet(*paths) if paths else None

    def write(self, table: str, rows: DataFrame, column: str) -> dict[str, str]:
        """Write new versions of the partitions in ``rows``; returns their places for ``commit``."""
        folder = f"{self.root}/{table}/{uuid.uuid4().hex}"
        rows.hint("rebalance", F.col(column)).write.partitionBy(column).parquet(folder)
        return {name.split("=", 1)[1]: f"{folder}/{name}" for name in list_subdirs(self.spark, folder) if "=" in name}

    def commit(self, batch_id: int, changed: dict[str, dict[str, str | None]]) -> None:
        """Switch readers to the new partitions of all tables; a place of None drops a partition.

        A batch may be followed by more commits of the same id, which only move its rows.
        """
        tables = self._committed()["tables"]
        merged = {name: tables.get(name, {}) | changed.get(name, {}) for name in tables.keys() | changed.keys()}
        kept = {name: {value: place for value, place in places.items() if place} for name, places in merged.items()}
        number = max(map(int, list_subdirs(self.spark, f"{self.root}/commits")), default=-1) + 1
        write_text(self.spark, f"{self.root}/commits/{number}/state", json.dumps({"batch": batch_id, "tables": kept}))
        write_text(self.spark, f"{self.root}/commits/{number}/_SUCCESS", "")


class KeyedStreamTables(StreamTables):
    """Stream tables in buckets by the hash of a key column each, so that a batch rewrites only the buckets it touches.

    ``keys`` names the key column of each table.  All tables have equally many
    buckets, so rows of equal keys lie in buckets of one name.
    """

    def __init__(self, spark: SparkSession, root: str, keys: dict[str, str], buckets: int | None = None):
        super().__init__(spark, root)
        self.keys, self._first_buckets = keys, buckets or DEFAULT_BUCKETS

    @property
    def buckets(self) -> int:
        """How many buckets each table has now."""
        stored = next((bucket for table in self.keys for bucket in self.partitions(table)), None)
        return int(stored.split("-")[-1]) if stored else self._first_buckets

    def bucketed(self, rows: DataFrame, key: str, buckets: int | None = None) -> DataFrame:
        """``rows`` with the name of their bucket in a column ``bucket``."""
        buckets = buckets or self.buckets
        name: Column = F.concat(F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("string"), F.lit(f"-of-{buckets}"))
        return rows.withColumn("bucket", name)

    @staticmethod
    def touched(rows: DataFrame) -> list[str]:
        """The buckets that ``rows`` fall into."""
        return [r["bucket"] for r in rows.select("bucket").distinct().collect()]  # at most as many as buckets

    def newer(self, table: str, rows: DataFrame, version: str) -> tuple[DataFrame, DataFrame]:
        """Compare a batch with a table that keeps the latest version of each key.

        Returns the rows that are later than the stored ones, each with the row it
        replaces in a struct ``old`` (or NULL), and the new contents of the buckets
        they fall into.
        """
        key, columns = self.keys[table], rows.columns
        incoming = checkpointed(self.bucketed(first_row_per_group(rows, [key], [version], descending=True), key))
        stored = self.read(table, self.touched(incoming))
        if stored is None:
            stored = incoming.drop("bucket").limit(0)
        old = stored.select(F.col(key).alias("__key"), F.struct(*columns).alias("old"))
        changed = checkpointed(incoming.join(old, F.col(key) == F.col("__key"), "left").drop("__key")
                               .where(F.col("old").isNull() | (F.col(version) > F.col(f"old.{version}"))))
        kept = self.bucketed(stored.join(changed.select(key), key, "left_anti"), key)
        return changed, kept.select(*columns, "bucket").unionByName(changed.drop("old"))

    def split_full_buckets(self, batch_id: int, written: dict[str, dict[str, str | None]]) -> None:
        """Double the buckets once those just written hold too much.  Readers switch in one commit."""
        places = [[place for place in table.values() if place] for table in written.values()]
        if not any(p and self.spark.read.parquet(*p).count() > 2 * ROWS_PER_BUCKET * len(p) for p in places):
            return
        buckets, changed = 2 * self.buckets, {}
        for table, key in self.keys.items():
            stored = self.read(table)
            if stored is not None:
                changed[table] = dict.fromkeys(self.partitions(table)) | self.write(table, self.bucketed(stored, key, buckets), "bucket")
        self.commit(batch_id, changed)
