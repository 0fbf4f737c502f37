"""Quality rules applied as a short-circuit cascade.

Each rule is timed on a sample, where it is also seen how much it rejects.  The
rules then run in descending order of rejections per second, and each looks only
at the texts that those before it let pass.  A text's verdict doesn't depend on
the order; only the work does.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import IS_SPACE, hashes, mixed, parts, runs, sums

REPEAT_WINDOW = 5

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_IS_UPPER = np.isin(np.arange(256), range(ord("A"), ord("Z") + 1))
_IS_LOWER = np.isin(np.arange(256), range(ord("a"), ord("z") + 1))
_IS_LETTER = _IS_UPPER | _IS_LOWER | (np.arange(256) >= 128)
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


@dataclass(frozen=True)
class Rule:
    """``rejects`` says for each text of an Arrow column whether the rule rejects it."""

    name: str
    rejects: Callable[[pa.Array], np.ndarray]


def _by_part(texts: pa.Array, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    found = [measure(*part) for part in parts(texts)]
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def _count_bytes(texts: pa.Array, counted: np.ndarray) -> np.ndarray:
    return _by_part(texts, lambda data, offsets: sums(counted[data], offsets))


def count_words(texts: pa.Array) -> np.ndarray:
    """Words of each text, split at ASCII white space."""
    return _by_part(texts, lambda data, offsets: np.diff(np.searchsorted(runs(~IS_SPACE[data], offsets)[0], offsets)))


def count_word_characters(texts: pa.Array) -> np.ndarray:
    """Characters of each text that belong to words."""
    return _count_bytes(texts, _STARTS_CHARACTER & ~IS_SPACE)


def count_symbols(texts: pa.Array) -> np.ndarray:
    """Characters of each text that are one of ``#*$%&|<>``."""
    return _count_bytes(texts, _IS_SYMBOL)


def count_repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines of each text that have a word and equal an earlier line."""
    found = np.zeros(len(texts), np.int64)
    for row, text in enumerate(texts):
        lines = (text.as_py() or "").encode().split(b"\n")
        if len(set(lines)) < len(lines):
            found[row] = sum(n - 1 for line, n in Counter(lines).items() if n > 1 and line.strip())
    return found


def count_repeated_words(texts: pa.Array, window: int = REPEAT_WINDOW) -> np.ndarray:
    """Words of each text in runs of ``window`` words that occur in it twice or more."""

    def measure(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        start, end = runs(~IS_SPACE[data], offsets)
        bounds = np.searchsorted(start, offsets)
        if len(start) < window:
            return np.zeros(len(offsets) - 1, np.int64)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        word, places = hashes(data, start, end), len(start) - window + 1
        key = text[:places].astype(np.uint64)
        for k in range(window):
            key = mixed(key + word[k : k + places])
        place = np.flatnonzero(text[:places] == text[window - 1 :])
        place = place[np.argsort(key[place])]
        same = key[place[1:]] == key[place[:-1]]
        repeated = place[np.append(same, False) | np.append(False, same)] if len(place) else place
        cover = np.zeros(len(start) + 1, np.int64)
        np.add.at(cover, repeated, 1)
        np.add.at(cover, repeated + window, -1)
        return sums(np.cumsum(cover)[:-1] > 0, bounds)

    return _by_part(texts, measure)


def _words_with_letters(texts: pa.Array) -> np.ndarray:
    def measure(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        start, end = runs(~IS_SPACE[data], offsets)
        letters = sums(_IS_LETTER[data], np.append(np.stack([start, end], 1).ravel(), 0))[:-1:2]
        return sums(letters > 0, np.searchsorted(start, offsets))

    return _by_part(texts, measure)


#: Prose passes these; tables, code, shouting and texts that repeat themselves don't.
RULES = (
    Rule("few_words", lambda t: count_words(t) < 10),
    Rule("symbols", lambda t: 10 * count_symbols(t) > count_words(t)),
    Rule("capitals", lambda t: _count_bytes(t, _IS_UPPER) > _count_bytes(t, _IS_LOWER)),
    Rule("without_letters", lambda t: 10 * _words_with_letters(t) < 7 * count_words(t)),
    Rule("repeated_lines", lambda t: 10 * count_repeated_lines(t) > 3 * (pc.count_substring(pc.fill_null(t, ""), "\n").to_numpy(zero_copy_only=False) + 1)),
    Rule("repeated_words", lambda t: 100 * count_repeated_words(t) > 20 * count_words(t)),
)


def measure_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 5000) -> dict[str, tuple[float, int]]:
    """CPU seconds and rejected texts of each rule over about ``sample_rows`` documents.

    ``docs`` has ``doc_id`` and ``text``; the sample is chosen by a hash of the id.
    """
    total = docs.count()
    sample = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("cost")), F.lit(max(1, total))) < sample_rows).select("text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rule in rules:
                began = time.thread_time()
                rejected = int(rule.rejects(batch["text"]).sum())
                yield pa.RecordBatch.from_pydict({"rule": [rule.name], "seconds": [time.thread_time() - began], "rejected": [rejected]})

    found = sample.mapInArrow(measure, "rule string, seconds double, rejected long")
    return {r["rule"]: (r["s"], r["n"]) for r in found.groupBy("rule").agg(F.sum("seconds").alias("s"), F.sum("rejected").alias("n")).collect()}


def ordered_rules(rules: Sequence[Rule], measured: dict[str, tuple[float, int]]) -> list[Rule]:
    """The rules by falling rejections per second; those that weren't measured come last."""
    gain = {name: rejected / max(seconds, 1e-9) for name, (seconds, rejected) in measured.items()}
    return sorted(rules, key=lambda rule: -gain.get(rule.name, -1))


def rejected_by(text: Column, rules: Sequence[Rule]) -> Column:
    """Name of the first of ``rules`` that rejects the text, or null if none does.

    Null and empty texts are texts without words.
    """

    @F.arrow_udf("string")
    def cascade(texts: pa.Array) -> pa.Array:
        verdict, left = np.full(len(texts), None, object), np.arange(len(texts))
        for rule in rules:
            rejected = rule.rejects(texts.take(pa.array(left)))
            verdict[left[rejected]] = rule.name
            left = left[~rejected]
            if not len(left):
                break
        return pa.array(verdict, pa.string())

    return cascade(text)


def measures(text: Column) -> Column:
    """Counts of a text column: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``."""
    counts = {
        "n_words": count_words,
        "word_chars": count_word_characters,
        "n_symbols": count_symbols,
        "n_dup_lines": count_repeated_lines,
        "n_repeat_words": count_repeated_words,
    }

    @F.arrow_udf(", ".join(f"{name} long" for name in counts))
    def counted(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(count(texts), pa.int64()) for count in counts.values()], list(counts))

    return counted(text)


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 5000) -> DataFrame:
    """``doc_id``, the text's ``measures`` and ``rejected_by`` of each document, by rules in the order found best."""
    ordered = ordered_rules(rules, measure_rules(docs, rules, sample_rows))
    return docs.select("doc_id", measures(F.col("text")).alias("m"), rejected_by(F.col("text"), ordered).alias("rejected_by")).select("doc_id", "m.*", "rejected_by")
