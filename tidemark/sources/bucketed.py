"""A stored table in key buckets, of which a change rewrites only those that it touches.

Every version is a small file that says where each bucket's rows lie.  Versions share the
buckets that didn't change, and older versions stay readable.  A version exists once its
file is complete, so a run that stops earlier leaves the table as it was.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.incremental import assert_unique_keys, merge_by_key
from tidemark.storage import checkpointed, list_subdirs, path_exists, read_text, write_text
from tidemark.streaming.state import StreamTables

#: Rows of a bucket when a table is written whole; buckets of twice as many are split.
ROWS_PER_BUCKET = 1_000_000


class BucketedTable:
    """Rows bucketed by ``key`` under one folder."""

    def __init__(self, spark: SparkSession, root: str, key: list[str], rows_per_bucket: int = ROWS_PER_BUCKET):
        self.spark, self.root, self.key, self.rows_per_bucket = spark, root.rstrip("/"), key, rows_per_bucket

    def versions(self) -> list[int]:
        """Numbers of the committed versions, oldest first."""
        found = (int(name) for name in list_subdirs(self.spark, f"{self.root}/versions"))
        return sorted(n for n in found if path_exists(self.spark, f"{self.root}/versions/{n}/_SUCCESS"))

    def current_version(self) -> int | None:
        return max(self.versions(), default=None)

    def exists(self) -> bool:
        return self.current_version() is not None

    def layout(self, version: int | None = None) -> dict:
        """``buckets`` (their number), ``places`` (the folder of each that has rows) and ``schema`` of a version."""
        version = self.current_version() if version is None else version
        text = None if version is None else read_text(self.spark, f"{self.root}/versions/{version}/layout")
        if text is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return json.loads(text)

    def _rows(self, layout: dict, buckets: list[str] | None = None) -> DataFrame:
        schema = StructType.fromJson(layout["schema"])
        places = [place for bucket, place in layout["places"].items() if buckets is None or bucket in buckets]
        return self.spark.read.schema(schema).parquet(*places) if places else self.spark.createDataFrame([], schema)

    def read(self, version: int | None = None) -> DataFrame:
        """The newest committed version, or an older one."""
        return self._rows(self.layout(version))

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(buckets)).cast("string")

    def _commit(self, rows: DataFrame, buckets: int, kept: dict[str, str]) -> int:
        places = StreamTables(self.spark, self.root).write("rows", rows.withColumn("bucket", self._bucket(buckets)), "bucket")
        version = max(map(int, list_subdirs(self.spark, f"{self.root}/versions")), default=0) + 1
        layout = {"buckets": buckets, "places": kept | places, "schema": rows.schema.jsonValue()}
        write_text(self.spark, f"{self.root}/versions/{version}/layout", json.dumps(layout))
        write_text(self.spark, f"{self.root}/versions/{version}/_SUCCESS", "")
        if places and self._rows(layout, list(places)).count() > 2 * self.rows_per_bucket * len(places):
            return self._commit(self.read(version), 2 * buckets, {})
        return version

    def write(self, rows: DataFrame) -> int:
        """Commit ``rows`` as the whole table and return the version's number."""
        rows = checkpointed(rows)
        return self._commit(rows, max(1, -(-rows.count() // self.rows_per_bucket)), {})

    def _touched(self, layout: dict, keys: DataFrame) -> list[str]:
        return [r["bucket"] for r in keys.select(self._bucket(layout["buckets"]).alias("bucket")).distinct().collect()]  # at most as many as buckets

    def merge(self, delta: DataFrame, update_columns: list[str] | None = None) -> int:
        """Merge a change set by key, as ``merge_by_key`` does.  Without changes, no version is made."""
        layout, delta = self.layout(), checkpointed(delta)
        assert_unique_keys(delta, self.key)
        touched = self._touched(layout, delta)
        if not touched:
            return self.current_version()
        merged = merge_by_key(self._rows(layout, touched), delta, self.key, update_columns)
        return self._commit(merged, layout["buckets"], {b: place for b, place in layout["places"].items() if b not in touched})

    def repair(self, correct: DataFrame, wrong: DataFrame) -> int:
        """Take all rows of the buckets that hold the keys of ``wrong`` from ``correct``, the whole table as it should be."""
        layout = self.layout()
        touched = self._touched(layout, wrong)
        if not touched:
            return self.current_version()
        rows = correct.where(self._bucket(layout["buckets"]).isin(touched)).select(*StructType.fromJson(layout["schema"]).names)
        return self._commit(rows, layout["buckets"], {b: place for b, place in layout["places"].items() if b not in touched})
