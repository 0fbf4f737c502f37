"""Near-duplicate documents by SimHash fingerprints and exact comparison in tiles.

Two fingerprints that differ in at most ``radius`` bits have population counts
(numbers of set bits) at most ``radius`` apart.  Fingerprints are dealt into
tiles of one population count and bounded size, and only tiles whose counts lie
within the radius meet.  There every pair is compared by exclusive-or and a bit
count, so no link is missed.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm.components import connected_components
from tidemark.storage import checkpointed

#: Fingerprints in a tile, on average; a task compares two tiles.
TILE_ROWS = 1 << 17

_COMPARED_AT_ONCE = 1 << 18
_HASHED_AT_ONCE = 1 << 15


def simhash(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    A to Z are lower-cased and words are split at ASCII white space.  A text of
    fewer words than a shingle counts as one shingle; a text without words, or a
    null, has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, first, None) for first in range(width))))
    hashes = map(xxh64_intdigest, shingles, repeat(seed))
    ones, n = np.zeros(64, np.int64), len(words) - width + 1
    for _ in range(0, n, _HASHED_AT_ONCE):
        h = np.fromiter(islice(hashes, _HASHED_AT_ONCE), "<u8")
        ones += np.unpackbits(h.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """``simhash`` of a text column, as a long."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), shingle_words, seed) for t in texts], pa.int64())

    return hashed(text)


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows the smallest label of their group, in place."""
    while True:
        x, y = label[a], label[b]
        differ = x != y
        if not differ.any():
            return
        np.minimum.at(label, np.maximum(x, y)[differ], np.minimum(x, y)[differ])
        while (label != (above := label[label])).any():
            label[:] = above


def link_tiles(left: np.ndarray, right: np.ndarray | None, radius: int) -> np.ndarray:
    """Group label of each fingerprint of ``left`` and then ``right``, linked across the two tiles.

    Without ``right``, the links within ``left``.  Groups come out in place of
    links, so that many near copies of one text don't make a row for each pair.
    """
    other, shift = (left, 0) if right is None else (right, len(left))
    label = np.arange(len(left) + (0 if right is None else len(right)))
    step = max(1, _COMPARED_AT_ONCE // max(1, len(other)))
    for row in range(0, len(left), step):
        first = row if right is None else 0  # within a tile, earlier rows have met these
        near = np.bitwise_count(left[row : row + step, None] ^ other[None, first:]) <= radius
        # Several times as fast as nonzero() on two dimensions.
        a, b = np.divmod(np.flatnonzero(near), near.shape[1])
        a, b = a + row, b + first
        if right is None:
            a, b = a[a < b], b[a < b]
        if len(a):
            _merge(label, a, b + shift)
    return label


def linked_fingerprints(prints: DataFrame, radius: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``a``, ``b`` between the nodes of ``prints`` whose fingerprints lie within ``radius``.

    ``prints`` has ``node`` (long) and ``fingerprint``, each once.  The links
    join everything within reach but leave out those that others imply.
    """
    prints = prints.withColumn("ones", F.bit_count("fingerprint"))
    sizes = {r["ones"]: r["n"] for r in prints.groupBy("ones").agg(F.count("*").alias("n")).collect()}
    tiles = [-(-sizes.get(ones, 0) // tile_rows) for ones in range(65)]  # of each population count
    tiles_of = lambda ones: F.element_at(F.array(*map(F.lit, tiles)), (ones + 1).cast("int"))
    near = F.explode(F.sequence(F.greatest(F.col("ones") - radius, F.lit(0)), F.least(F.col("ones") + radius, F.lit(64))))
    own = F.col("ones") * (1 << 32) + F.pmod(F.xxhash64("fingerprint"), tiles_of(F.col("ones")))
    met = (
        prints.select("node", "fingerprint", own.alias("tile"), near.alias("near"))
        .where(tiles_of(F.col("near")) > 0)
        .select("node", "fingerprint", "tile", F.explode(F.sequence(F.col("near") * (1 << 32), F.col("near") * (1 << 32) + tiles_of(F.col("near")) - 1)).alias("other"))
        .select("node", "fingerprint", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    )

    def compare(pair: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        first = rows["tile"].to_numpy() == pair[0]
        bits, node = rows["fingerprint"].to_numpy().view(np.uint64), rows["node"].to_numpy()
        node = np.concatenate([node[first], node[~first]])
        label = link_tiles(bits[first], None if pair[0] == pair[1] else bits[~first], radius)
        moved = np.flatnonzero(label != np.arange(len(label)))
        return pd.DataFrame({"a": node[moved], "b": node[label[moved]]})

    return met.groupBy("low", "high").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of each document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked,
    and ``component_id`` is the smallest ``doc_id`` that links reach.  Null and
    empty texts have fingerprint 0 and link like any other.  A document without
    an id gets the component of its fingerprint; where no document with that
    fingerprint has an id, the component is null and links nothing.  Repeated
    rows stay repeated.
    """
    prints = checkpointed(docs.select("doc_id", fingerprint(F.col("text"), shingle_words, seed).alias("fingerprint")))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    joined = connected_components(linked_fingerprints(distinct.where("node is not null"), radius))
    component = distinct.join(joined, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")
