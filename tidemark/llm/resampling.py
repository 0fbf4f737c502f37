"""Quality selection by importance resampling.

Two models count hashed words and word pairs: one the texts known to be good,
one all texts.  A text's importance weight is the ratio of its probabilities
under the two.  Adding Gumbel noise to the logarithms of the weights and taking
the k largest samples k texts in proportion to their weights, without
replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import IS_SPACE, hashes, mixed, parts, runs, sums
from tidemark.storage import checkpointed

#: Classes that words and word pairs are hashed into.
BUCKETS = 1 << 14

#: The good texts' model starts as if it had seen so many tokens of all texts.  Few good
#: texts say little about rare words, and this keeps their weight near 1.
PRIOR_TOKENS = 4_000_000

_BYTES = np.arange(256)
#: White space, letters and digits, everything else: words and marks are tokens of their own.
_KIND = np.where(IS_SPACE, 0, np.where([b >= 128 or chr(b).isalnum() for b in _BYTES], 1, 2)).astype(np.uint8)


def _features(data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each token and of each pair that it begins, and each text's first token."""
    start, end = runs(_KIND[data], offsets)
    bounds = np.searchsorted(start, offsets)
    token = hashes(data, start, end)
    pair = mixed(token + np.uint64(1) + np.roll(mixed(token), -1))
    last = bounds[1:][np.diff(bounds) > 0] - 1
    pair[last] = token[last]  # a text's last token begins no pair; it counts twice
    return np.stack([token, pair], 1) % np.uint64(buckets), bounds


def fit(docs: DataFrame, buckets: int = BUCKETS, prior_tokens: int = PRIOR_TOKENS) -> np.ndarray:
    """Log ratio of each bucket's probability in good texts to that in all texts.

    ``docs`` has ``text`` and ``good`` (null: unknown).  All rows are counted;
    each task sends one row a bucket.  Without good texts every ratio is 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, buckets), np.int64)
        for batch in batches:
            good = pc.fill_null(batch["good"], False)
            for which, texts in enumerate((batch["text"].filter(good), batch["text"].filter(pc.invert(good)))):
                for data, offsets in parts(pc.utf8_lower(texts)):
                    seen[which] += np.bincount(_features(data, offsets, buckets)[0].ravel().astype(np.int64), minlength=buckets)
        some = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_pydict({"bucket": some, "good": seen[0, some], "other": seen[1, some]})

    counted = docs.select("text", "good").mapInArrow(count, "bucket long, good long, other long")
    table = counted.groupBy("bucket").agg(F.sum("good").alias("good"), F.sum("other").alias("other")).toArrow()
    good, every = np.zeros(buckets), np.ones(buckets)
    bucket = table["bucket"].to_numpy()
    good[bucket] += table["good"].to_numpy()
    every[bucket] += table["good"].to_numpy() + table["other"].to_numpy()
    every /= every.sum()
    return np.log((good + prior_tokens * every) / (good.sum() + prior_tokens)) - np.log(every)


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """Logarithm of a text's importance weight; 0 for a null text or one without a token."""

    @F.arrow_udf("double")
    def weighed(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for data, offsets in parts(pc.utf8_lower(texts)):
            bucket, bounds = _features(data, offsets, len(ratios))
            found.append(sums(ratios[bucket.astype(np.int64)].sum(axis=1), bounds))
        return pa.array(np.concatenate(found))

    return weighed(text)


def gumbel(key: Column, seed: int) -> Column:
    """Gumbel noise that depends only on the key and the seed."""
    uniform = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, k: int) -> float | None:
    """The k-th largest of a column of doubles, or None if it has fewer.

    Counts values in 1,024 classes, then again within the class that holds the
    k-th, until that holds one value: no sort of the table, however large k is.
    """
    values = values.toDF("value")
    low, high, n = values.agg(F.min("value"), F.max("value"), F.count("value")).first()
    if k < 1 or n < k:
        return None
    while low < high:
        place = F.least(F.floor((F.col("value") - low) / (high - low) * 1024), F.lit(1023))
        classes = values.where(F.col("value").between(low, high)).groupBy(place.alias("class")).agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
        for found in sorted(classes.collect(), key=lambda r: -r["class"]):
            if k <= found["n"]:
                low, high = found["low"], found["high"]
                break
            k -= found["n"]
    return low


def _scored(docs: DataFrame, good_ids: DataFrame, k: int | None, seed: int, prior_tokens: int) -> tuple[DataFrame, np.ndarray, float]:
    """Each document's ``log_weight`` and ``key``, the ratios behind them, and the smallest key kept."""
    good = good_ids.select("doc_id").distinct().withColumn("good", F.lit(True))
    ratios = fit(docs.select("doc_id", "text").join(F.broadcast(good), "doc_id", "left"), prior_tokens=prior_tokens)
    weight = docs.select("doc_id", log_weight(F.col("text"), ratios).alias("log_weight"))
    scored = checkpointed(weight.withColumn("key", F.col("log_weight") + gumbel(F.col("doc_id"), seed)))
    if k is None:
        k = round(scored.agg(F.sum(F.exp(F.least("log_weight", F.lit(0.0))))).first()[0] or 0)
    cut = kth_largest(scored.select("key"), k)
    return scored, ratios, cut if cut is not None else -np.inf if k else np.inf


def resample(docs: DataFrame, good_ids: DataFrame, k: int | None = None, seed: int = 0, prior_tokens: int = PRIOR_TOKENS) -> DataFrame:
    """``doc_id``, ``log_weight`` and ``kept`` of each document: k of them are kept.

    ``good_ids`` names documents (``doc_id``) known to be good; it is broadcast,
    so it must be a bounded sample.  Without ``k`` as many are kept as would be
    if each were kept with its weight as probability (1 at most), which is about
    the number of good documents.  Null and empty texts have weight 1.  Rows that
    tie with the last one kept are kept too.
    """
    scored, _, cut = _scored(docs, good_ids, k, seed, prior_tokens)
    return scored.select("doc_id", "log_weight", (F.col("key") >= cut).alias("kept"))


def resampled(docs: DataFrame, good_ids: DataFrame, k: int | None = None, seed: int = 0, prior_tokens: int = PRIOR_TOKENS) -> DataFrame:
    """The rows of ``docs`` that ``resample`` keeps, with all their columns."""
    _, ratios, cut = _scored(docs, good_ids, k, seed, prior_tokens)
    return docs.where(log_weight(F.col("text"), ratios) + gumbel(F.col("doc_id"), seed) >= cut)


def sample_good(labels: DataFrame, rows: int = 20_000) -> DataFrame:
    """Ids of up to ``rows`` documents labelled as good, chosen by a hash of the id."""
    return labels.where("quality = 1 and doc_id is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
