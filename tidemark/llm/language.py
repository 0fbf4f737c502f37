"""Language identification by prediction by partial matching (PPM).

For each language a tree of byte contexts is counted from labelled texts: how
often each byte followed each context of up to ``max_order`` bytes.  The counts
are then frozen.  A byte is coded in its longest known context; if it never
followed that context, an escape is paid (method C: an escape is as frequent as
there are distinct followers) and the next shorter context is tried, down to
eight bits for a byte that the language never showed.  The language that gives
a text the fewest bits is its language.

Texts are compared in lower case, with digits and ASCII punctuation read as blanks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import parts, sums

#: Predicted where nothing can be told: null texts and texts without a letter.
UNDETERMINED = "und"

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 0x20


@dataclass(frozen=True)
class ContextTrees:
    """Code lengths in bits of all languages' trees, by context length.

    ``grams[k]`` holds, in order, each context of k bytes with the byte after it
    (as one integer), and ``bits[k]`` what that byte costs there in each language.
    ``contexts[k]`` and ``escapes[k]`` hold the cost of leaving a context of k bytes.
    """

    languages: list[str]
    grams: list[np.ndarray]
    bits: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]


def _grams(data: np.ndarray, offsets: np.ndarray, max_order: int) -> np.ndarray:
    """For each byte, the ``max_order`` bytes before it and itself as one integer.

    Before a text's first byte there are blanks.
    """
    code = _FOLD[data].astype(np.uint64)
    row_start = np.repeat(offsets[:-1], np.diff(offsets))
    place = np.arange(len(data)) - row_start
    out = code.copy()
    for back in range(1, max_order + 1):
        before = np.full(len(data), 0x20, np.uint64)
        before[back:] = code[:-back] if len(code) > back else code[:0]
        before[place < back] = 0x20
        out |= before << np.uint64(8 * back)
    return out


def sample_labelled(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` texts of each language, chosen by a hash of the id.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows without a text or language are left out.
    """
    known = labelled.where("text is not null and lang is not null")
    share = known.groupBy("lang").agg((F.lit(per_language) / F.count("*")).alias("share"))
    chance = (F.xxhash64("doc_id", F.lit("sample")) % 1_000_000 + 1_000_000) % 1_000_000 / 1_000_000
    return known.join(F.broadcast(share), "lang").where(chance < F.col("share")).select("lang", "text")


def fit(labelled: DataFrame, max_order: int = 3, per_language: int = 2000) -> ContextTrees:
    """Context trees from ``doc_id``, ``text`` and ``lang`` of a sample of about ``per_language`` texts each.

    The trees' size follows the sample, not the table.  Without any labelled text
    the result knows no language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                texts = pc.utf8_lower(batch["text"].filter(pc.equal(batch["lang"], lang)))
                for data, offsets in parts(texts):
                    gram, n = np.unique(_grams(data, offsets, max_order), return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": [lang] * len(gram), "gram": gram.astype(np.int64), "n": n})

    counted = sample_labelled(labelled, per_language).mapInArrow(count, "lang string, gram long, n long")
    table = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    return _trees(table["lang"].to_pylist(), table["gram"].to_numpy().astype(np.uint64), table["n"].to_numpy(), max_order)


def _trees(lang: list[str], gram: np.ndarray, n: np.ndarray, max_order: int) -> ContextTrees:
    languages = sorted(set(lang))
    column = np.array([languages.index(x) for x in lang], np.int64)
    grams, bits, contexts, escapes = [], [], [], []
    shorter = np.full((1, len(languages)), 8.0)
    for order in range(max_order + 1):
        known, row = np.unique(gram & np.uint64((1 << 8 * (order + 1)) - 1), return_inverse=True)
        seen = np.zeros((len(known), len(languages)))
        np.add.at(seen, (row, column), n)
        context = known & np.uint64((1 << 8 * (order + 1)) - (1 << 8)) if order else np.zeros(len(known), np.uint64)
        context, of = np.unique(context >> np.uint64(8), return_inverse=True)
        total, distinct = np.zeros((2, len(context), len(languages)))
        np.add.at(total, of, seen)
        np.add.at(distinct, of, seen > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, -np.log2(distinct / (total + distinct)), 0.0)
            direct = -np.log2(seen / (total + distinct)[of])
        below = shorter[np.searchsorted(grams[-1], known & np.uint64((1 << 8 * order) - 1))] if order else shorter
        shorter = np.where(seen > 0, direct, escape[of] + below)
        grams.append(known)
        bits.append(shorter.astype(np.float32))
        contexts.append(context)
        escapes.append(escape.astype(np.float32))
    return ContextTrees(languages, grams, bits, contexts, escapes)


def _find(sorted_values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return at, sorted_values[at] == wanted


def code_lengths(trees: ContextTrees, texts: pa.Array) -> np.ndarray:
    """Bits that each text takes in each language: one row a text, one column a language."""
    out = [np.zeros((0, len(trees.languages)))]
    top = len(trees.grams) - 1
    for data, offsets in parts(pc.utf8_lower(texts), 1 << 18):
        gram = _grams(data, offsets, top)
        at, found = _find(trees.grams[top], gram)
        bits = trees.bits[top][at]
        rest = np.flatnonzero(~found)
        bits[rest] = 0
        for order in range(top, -1, -1):  # bytes new to this context in every language
            if not len(rest):
                break
            at, known = _find(trees.contexts[order], (gram[rest] & np.uint64((1 << 8 * (order + 1)) - 1)) >> np.uint64(8))
            bits[rest] += np.where(known[:, None], trees.escapes[order][at], 0)
            if not order:
                bits[rest] += 8
                break
            at, found = _find(trees.grams[order - 1], gram[rest] & np.uint64((1 << 8 * order) - 1))
            bits[rest[found]] += trees.bits[order - 1][at[found]]
            rest = rest[~found]
        out.append(sums(bits, offsets))
    return np.concatenate(out)


def predict(trees: ContextTrees, text: Column) -> Column:
    """``lang_pred`` and ``score`` of a text column.

    ``score`` is the probability of the language if all were equally likely
    before.  A null text, a text without a letter, and any text when no language
    is known give ``und`` with score 0.  Of languages that need equally many
    bits, the first by name is taken.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        told = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        lang, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        if trees.languages and told.any():
            bits = code_lengths(trees, texts.filter(pa.array(told)))
            best = bits.argmin(axis=1)
            lang[told] = np.array(trees.languages, object)[best]
            score[told] = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)], ["lang_pred", "score"])

    return predicted(text)
