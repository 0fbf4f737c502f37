"""Approximate nearest neighbours by a permutation index.

A vector is represented by its nearest pivots in order of nearness.  It is posted
in the inverted file of each of these pivots, with the pivot's place.  A query
reads only the files of its own nearest pivots and ranks what it finds there by
footrule distance, the sum of the differences in place.  The best candidates are
ranked again by exact cosine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Index:
    """Parameters of the permutation index.

    ``pivots`` vectors far from each other are chosen among ``drawn``, which are
    drawn by a hash of their id.  Each vector is posted under its ``posted``
    nearest pivots.  A query ranks ``share`` of a block's vectors again, ``least``
    at least, and all others whose footrule distance is about as small.  A block
    holds about ``block_rows`` vectors, or a quarter as many queries.
    """

    pivots: int = 256
    drawn: int = 2048
    posted: int = 64
    share: float = 0.2
    least: int = 500
    block_rows: int = 20_000


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spread_out(drawn: np.ndarray, pivots: int) -> np.ndarray:
    """Up to ``pivots`` of the drawn vectors, each the farthest from those before it, at length 1.

    Near copies of one vector would tell nothing apart, and are left out as long as there are others.
    """
    drawn = _unit(drawn.astype(np.float64))
    chosen, nearness = [0], drawn @ drawn[0]
    while len(chosen) < pivots and nearness.min() < 1 - 1e-6:
        chosen.append(int(nearness.argmin()))
        nearness = np.maximum(nearness, drawn @ drawn[chosen[-1]])
    return drawn[chosen]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, posted: int) -> np.ndarray:
    """Numbers of each vector's ``posted`` nearest pivots, nearest first."""
    return np.argsort(-(_unit(vectors) @ pivots.T), axis=1, kind="stable")[:, :posted]


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, pivots: np.ndarray, k: int, index: Index) -> pd.DataFrame:
    """The k nearest vectors found for each query in one block, as ``query_id``, ``vec_id``, ``score``."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    # Of equal vectors only those with the k + 1 smallest ids can be among the k nearest, the query's own left out.
    _, kind = np.unique(vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True)
    by_kind = np.argsort(kind, kind="stable")
    # Rows that repeat both id and vector count once.
    by_kind = by_kind[np.r_[True, (np.diff(kind[by_kind]) != 0) | (np.diff(ids[by_kind]) != 0)]]
    kinds = kind[by_kind]
    rank = np.arange(len(kinds)) - np.searchsorted(kinds, kinds)
    kept = np.sort(by_kind[rank <= k])
    vectors, ids = vectors[kept].astype(np.float64), ids[kept]
    lengths = np.sqrt((vectors * vectors).sum(axis=1))

    posted = nearest_pivots(vectors, pivots, index.posted)
    # A pivot's file has a weight for each vector: ``posted`` less the pivot's place, or 0 where the vector lacks it.
    by_place = (index.posted - np.arange(posted.shape[1])).astype(np.min_scalar_type(index.posted))[:, None]
    files = np.zeros((len(pivots), len(ids)), by_place.dtype)
    files[posted.T, np.arange(len(ids))] = by_place
    asked = np.repeat(by_place, len(ids), axis=1)

    unit = (vectors / lengths[:, None]).astype(np.float32)
    slack = (unit.shape[1] + 8) * np.finfo(np.float32).eps  # more than two cosines in single precision are off by
    found_ids, found_scores = [], []
    candidates = max(index.least, int(index.share * len(ids)))
    for query, own, near in zip(queries.astype(np.float64), query_ids, nearest_pivots(queries, pivots, index.posted)):
        # With place ``posted`` for a pivot that one of the two lacks, footrule = constant - 2 * score.
        score = np.minimum(files[near], asked).sum(axis=0, dtype=np.int32)
        # Near copies differ by a few places, so one place for each posted pivot keeps such a group together.
        cut = -np.partition(-score, candidates)[candidates] - index.posted if len(ids) > candidates else 0
        at = np.flatnonzero((score >= cut) & (ids != own))
        length = np.sqrt((query * query).sum())
        if len(at) > k:
            # Single precision tells which candidates can be among the k nearest.
            rough = unit.take(at, axis=0) @ (query / length).astype(np.float32)
            at = at[rough >= np.partition(rough, -k)[-k] - slack]
        products = [(vectors[part] * query).sum(axis=1) for part in np.array_split(at, len(at) // 4096 + 1)]
        cosine = np.concatenate(products) / (lengths[at] * length)
        best = np.lexsort((ids[at], -cosine))[:k]
        found_ids.append(ids[at][best])
        found_scores.append(cosine[best])
    if not found_ids:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return pd.DataFrame({"query_id": np.repeat(query_ids, [*map(len, found_ids)]), "vec_id": np.concatenate(found_ids), "score": np.concatenate(found_scores)})


def nearest_neighbours(embeddings: DataFrame, is_query: Column, k: int = 5, index: Index = Index()) -> DataFrame:
    """The k nearest other vectors found for each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``embeddings`` has ``vec_id`` and ``embedding``; queries are its rows where
    ``is_query`` holds.  ``score`` is the cosine in double precision; ties go to
    the smaller id.  Vectors without an id, without a length, or with a null or
    non-finite component take no part, nor do those of another length than the
    commonest.  Repeated rows count once.  A query finds fewer than k where there
    are no more vectors.

    Vectors and queries are dealt into blocks of bounded size, and each pair of
    blocks is searched by itself.
    """
    usable = F.expr("vec_id is not null and embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(embedding, x -> x <> 0)")
    clean = embeddings.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"), is_query.alias("is_query")).where(usable)
    sizes = clean.groupBy(F.size("embedding").alias("width")).agg(F.count("*").alias("n"), F.count_if("is_query").alias("queries")).orderBy(F.desc("n"), "width").first()
    if sizes is None:
        return clean.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    clean = clean.where(F.size("embedding") == sizes["width"])
    drawn = clean.select("embedding").orderBy(F.xxhash64("vec_id", F.lit("pivot")), "vec_id").limit(index.drawn).collect()
    pivots = spread_out(np.array([r["embedding"] for r in drawn]), index.pivots)

    blocks = -(-sizes["n"] // index.block_rows)
    query_blocks = max(1, -(-sizes["queries"] * 4 // index.block_rows))
    block, query_block = (F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in (blocks, query_blocks))
    vectors = clean.select("vec_id", "embedding", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"))
    queries = clean.where("is_query").select("vec_id", "embedding", query_block.alias("query_block"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(np.stack(asked["embedding"]), asked["vec_id"].to_numpy(), np.stack(held["embedding"]), held["vec_id"].to_numpy(), pivots, k, index)

    pairs = ["block", "query_block"]
    found = queries.groupBy(*pairs).cogroup(vectors.groupBy(*pairs)).applyInPandas(search, "query_id long, vec_id long, score double")
    nearest = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k).alias("near"))
    return nearest.select("query_id", F.posexplode("near").alias("at", "near")).select("query_id", (F.col("at") + 1).alias("rank"), "near.vec_id", (-F.col("near.far")).alias("score"))
