"""Digests of whole groups of rows, however large a group is."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame


def digest_of_sorted(rows: DataFrame, group: str, value: str) -> DataFrame:
    """``group`` and ``sha256``: the SHA-256, in hexadecimal digits, of its values in ascending order, joined by commas.

    Stretches of the sorted values are joined first, by many tasks also where one group
    is large.  The digest then reads these stretches one after another and keeps none.
    ``group`` is a text column without nulls, ``value`` a long one, and equal rows count each.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch[0].to_pylist(), batch[1].to_pylist())
            runs = [(key, [v for _, v in run]) for key, run in groupby(pairs, key=lambda pair: pair[0])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in runs], pa.string()), pa.array([v[0] for _, v in runs], pa.int64()), pa.array([",".join(map(str, v)) for _, v in runs], pa.string())],
                ["key", "first", "joined"],
            )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for next_key, joined in zip(batch["key"].to_pylist(), batch["joined"].to_pylist()):
                if next_key == key:
                    state.update(b",")
                else:
                    if state:
                        done.append((key, state.hexdigest()))
                    key, state = next_key, hashlib.sha256()
                state.update(joined.encode())
            yield pa.RecordBatch.from_pydict({"key": pa.array([k for k, _ in done], pa.string()), "sha256": pa.array([d for _, d in done], pa.string())})
        if state:
            yield pa.RecordBatch.from_pydict({"key": [key], "sha256": [state.hexdigest()]})

    stretches = rows.select(group, value).repartitionByRange(group, value).sortWithinPartitions(group, value)
    stretches = stretches.mapInArrow(join, "key string, first long, joined string")
    digests = stretches.repartition("key").sortWithinPartitions("key", "first").mapInArrow(digest, "key string, sha256 string")
    return digests.withColumnRenamed("key", group)
