"""Mixing sources to target weights by balanced sampling with the cube method.

A source that is to give more words than it has repeats all its documents as
often as fits; what is left is a chance, equal for all its documents, to be taken
once more.  The cube method settles these chances: it moves those of three
documents at a time along the direction in which neither the expected number of
documents nor that of words changes, until one of them is 0 or 1.  The last few
documents of a source land together where its words come closest to the target.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import WORD
from tidemark.storage import checkpointed

#: Documents whose chances one task settles together.
BLOCK_ROWS = 5_000

#: Documents of a source that land together; two more may be open from the flight.
LANDING_ROWS = 12

#: A document of more than so many times the mean size is a giant.
_GIANT = 4

_SURE = 1e-9


def targets(sizes: Sequence[float], weights: Sequence[float], most_repeats: float = 3) -> list[float]:
    """How much each source gives, so that all together give the sum of ``sizes``.

    The sum is shared by weight.  A source gives ``most_repeats`` times its size
    at most, and what it can't give is shared by weight among the others.
    """
    share, full, left = [0.0] * len(sizes), set(), float(sum(sizes))
    while True:
        rest = [i for i in range(len(sizes)) if i not in full]
        weight = sum(weights[i] for i in rest)
        for i in rest:
            share[i] = left * weights[i] / weight
        above = [i for i in rest if share[i] > most_repeats * sizes[i]]
        if not above:
            return share
        for i in above:
            share[i] = float(most_repeats * sizes[i])
            left -= share[i]
        full.update(above)


def settle_giants(sizes: Sequence[int], chances: Sequence[float], rng: random.Random) -> list[float]:
    """The chances after documents far longer than the others are taken or left.

    A giant would stay open to the end, and no few others could make up for it.
    So each is decided by its chance, and all the others' chances move together to
    keep the expected words.  Where they can't, the giant is decided the other way.
    """
    settled, limit = np.array(chances, float), _GIANT * sum(sizes) / max(1, len(sizes))
    still_open = [i for i, c in enumerate(chances) if 0 < c < 1]
    others = [i for i in still_open if sizes[i] <= limit]
    before = words = sum(sizes[i] * chances[i] for i in others)
    most = before / max((chances[i] for i in others), default=1)
    for i in sorted((i for i in still_open if sizes[i] > limit), key=lambda i: -sizes[i]):
        ways = [(way, words + sizes[i] * (chances[i] - way)) for way in ((1.0, 0.0) if rng.random() < chances[i] else (0.0, 1.0))]
        settled[i], words = min(ways, key=lambda way: max(0.0, -way[1], way[1] - most))
    if before:
        settled[others] = np.clip(settled[others] * words / before, 0, 1)
    return settled.tolist()


def _step(chance: list[float], direction: Sequence[float]) -> float:
    """How far the chances can move along the direction before one is 0 or 1."""
    return min(((1 - c) / d if d > 0 else -c / d) for c, d in zip(chance, direction) if d)


def settle(sizes: Sequence[int], chances: Sequence[float], rng: random.Random) -> list[float]:
    """The chances after the flight: all but two at most are 0 or 1.

    Their sum and the expected sum of sizes stay the same, and each document's
    probability to be taken is its chance.
    """
    chance, pool = list(chances), []
    for new in range(len(chance)):
        if not _SURE < chance[new] < 1 - _SURE:
            chance[new] = float(round(chance[new]))
            continue
        pool.append(new)
        if len(pool) < 3:
            continue
        a, b, c = (sizes[i] for i in pool)
        direction = (c - b, a - c, b - a) if not a == b == c else (1, -1, 0)
        now = [chance[i] for i in pool]
        up, down = _step(now, direction), _step(now, [-d for d in direction])
        move = up if rng.random() * (up + down) < down else -down
        for i, c, d in zip(pool, now, direction):
            moved = c + move * d
            chance[i] = 0.0 if moved < _SURE else 1.0 if moved > 1 - _SURE else moved
        pool = [i for i in pool if 0 < chance[i] < 1]
    return chance


def land(sizes: Sequence[int], chances: Sequence[float]) -> list[float]:
    """The chances with the open ones set so that words and documents come closest to what was expected.

    Every way to set them is tried, so there must be few.  Words count ten times
    as much as documents.
    """
    settled, at = np.array(chances), [i for i, c in enumerate(chances) if 0 < c < 1]
    if at:
        size, chance = np.array(sizes, float)[at], settled[at]
        off = (np.arange(1 << len(at))[:, None] >> np.arange(len(at)) & 1) - chance
        best = np.argmin(10 * abs(off @ size) / max(1.0, size.mean()) + abs(off.sum(axis=1)))
        settled[at] = best >> np.arange(len(at)) & 1
    return settled.tolist()


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_repeats: int = 3, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """How often each document is taken so that sources give words by weight.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  Sources in code point
    order, null last, have ``weights`` in turn.  Returns ``doc_id``, ``source``,
    ``size`` (words of the text; 0 for null), ``source_size``, ``target`` (of the
    source) and ``copies``.  Chances are settled in blocks of about ``block_rows``
    documents, which together should be far longer than any one.  Reruns agree.  Repeated rows count as documents of
    their own.  There are as many rows of sources on the driver as there are
    sources, but no documents.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = checkpointed(docs.select("doc_id", "source", size.alias("size")))
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    target = targets([r["size"] for r in found], [weights[i % len(weights)] for i in range(len(found))], most_repeats)
    plan = [(r["source"], r["size"], t, t / r["size"] if r["size"] else 0.0, -(-r["n"] // block_rows)) for r, t in zip(found, target)]
    plan = docs.sparkSession.createDataFrame(plan, "of string, source_size long, target double, ratio double, blocks long")
    units = sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", F.floor("ratio").alias("copies"), (F.col("ratio") - F.floor("ratio")).alias("chance"), "blocks"
    )

    def fly(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows, rng = rows.sort_values(["doc_id", "size"], kind="stable"), random.Random(f"{seed} {key}")
        rows = rows.iloc[rng.sample(range(len(rows)), len(rows))]
        sizes, chance, last = rows["size"].tolist(), rows["chance"].tolist(), rows["blocks"].iloc[0] == 1
        flying = max(0, len(rows) - LANDING_ROWS) if last else len(rows)
        chance = settle_giants(sizes, chance, rng)
        chance = settle(sizes[:flying], chance[:flying], rng) + chance[flying:]
        return rows.assign(chance=land(sizes, chance) if last else chance)

    settled = None
    while True:
        block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), "blocks")
        flown = checkpointed(units.groupBy("source", block.alias("block")).applyInPandas(lambda key, rows: fly(key, rows.drop(columns="block", errors="ignore")), units.schema))
        done = flown.where("chance in (0, 1)")
        settled = done if settled is None else settled.unionByName(done)
        units = flown.where("chance not in (0, 1)")
        most = units.agg(F.max("blocks")).first()[0]
        if most is None:
            return settled.select("doc_id", "source", "size", "source_size", "target", (F.col("copies") + F.col("chance")).cast("long").alias("copies"))
        units = units.withColumn("blocks", F.ceil(F.col("blocks") * 2 / block_rows))
