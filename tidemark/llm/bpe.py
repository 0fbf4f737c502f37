"""Byte-level byte pair encoding of texts, and decoding.

A text is split into words, and each word starts as a doubly linked list of its
bytes.  A priority queue holds the rank of every neighbouring pair that the
vocabulary merges.  The lowest rank is merged first, leftmost first; entries whose
pair has changed since are skipped.  Decoding joins the vocabulary's strings.

Vocabularies are ``tokenizer.json`` files of the byte-level kind without a
normaliser.  Ids equal those of the ``tokenizers`` library.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

#: How byte-level vocabularies split a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Other characters may be letters in one library's Unicode tables and unknown in another's.
_DISPUTED = re.compile(r"[^\x00-՗Ḁ-῿‐-⁤₠-₿　-ヿ一-龥가-힣]")

#: A long text is encoded in pieces of about so many characters, cut between a word and a blank.
_PIECE_CHARACTERS = 1 << 18
_CUT = re.compile(r"(?<=[!-~])[ \n]")

#: Words whose ids a worker remembers, and the longest of them.
_WORDS_HELD, _LONGEST_HELD = 1 << 19, 64


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary's strings, with the byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def merge(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> tuple[int, ...]:
    """The symbols after all merges; ``merges`` gives the rank and the new symbol of a pair."""
    end, pair = len(symbols), merges.get
    after, before, places = list(range(1, end + 1)), list(range(-1, end)), end + 1
    queue = [found[0] * places + left for left, found in enumerate(map(pair, zip(symbols, symbols[1:]))) if found]
    heapq.heapify(queue)
    while queue:
        rank, left = divmod(heapq.heappop(queue), places)
        right = after[left]
        found = pair((symbols[left], symbols[right])) if right < end else None
        if not found or found[0] != rank:
            continue
        symbols[left] = new = found[1]
        symbols[right] = -1
        after[left] = right = after[right]
        before[right] = left
        first = before[left]
        if first >= 0 and (found := pair((symbols[first], new))):
            heapq.heappush(queue, found[0] * places + first)
        if right < end and (found := pair((new, symbols[right]))):
            heapq.heappush(queue, found[0] * places + left)
    return tuple([s for s in symbols if s >= 0])


class Vocabulary(dict):
    """The ids of each word, found when first asked for and then remembered for a while."""

    def __init__(self, file: bytes):
        described = json.loads(file)
        if described["normalizer"] or described["pre_tokenizer"]["type"] != "ByteLevel" or described["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("only byte-level vocabularies without a normaliser or a leading blank are supported")
        ids, byte_of = described["model"]["vocab"], byte_letters()
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in described["model"]["merges"])
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.byte_ids = [ids[letter] for letter, _ in sorted(byte_of.items(), key=lambda item: item[1])]
        self.added = {token["content"]: token["id"] for token in described["added_tokens"]}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")
        strings = {i: bytes(map(byte_of.__getitem__, s)) for s, i in ids.items()} | {i: s.encode() for s, i in self.added.items()}
        in_order = [strings.get(i, b"") for i in range(max(strings) + 2)]  # the last one is for unknown ids
        self.strings, self.string_lengths = np.frombuffer(b"".join(in_order), np.uint8), np.array([len(s) for s in in_order])
        self.string_ends = np.cumsum(self.string_lengths)
        self.splitter = ByteLevel(add_prefix_space=False)

    def string(self, token: int) -> bytes:
        """The bytes that a token stands for."""
        end = self.string_ends[token]
        return self.strings[end - self.string_lengths[token] : end].tobytes()

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = merge([self.byte_ids[b] for b in word.encode()], self.merges)
        if len(word) <= _LONGEST_HELD:
            if len(self) >= _WORDS_HELD:
                self.clear()
            self[word] = found
        return found

    def words(self, text: str) -> Iterator[list[str]]:
        """The words of a text, a piece at a time."""
        start = 0
        while start < len(text):
            cut = _CUT.search(text, start + _PIECE_CHARACTERS)
            piece = text[start : cut.start() if cut else None]
            disputed = _DISPUTED.search(piece)
            yield [piece[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(piece)] if disputed else WORDS.findall(piece)
            start += len(piece)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text.  Added tokens, such as one for the end of a text, count wherever their strings occur."""
        ids = [np.zeros(0, np.int32)]
        for piece in re.split(self.added_pattern, text) if self.added else [text]:
            if piece in self.added:
                ids.append(np.array([self.added[piece]], np.int32))
            else:
                ids += (np.fromiter(chain.from_iterable(map(self.__getitem__, words)), np.int32) for words in self.words(piece))
        return np.concatenate(ids)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids.  Unknown ids are skipped, and bytes that aren't UTF-8 become U+FFFD."""
        joined, last = [], len(self.string_ends) - 1
        for first in range(0, len(ids), _PIECE_CHARACTERS):
            some = ids[first : first + _PIECE_CHARACTERS]
            some = np.where((some < 0) | (some > last), last, some)
            ends, length = self.string_ends[some], self.string_lengths[some]
            place = np.arange(length.sum()) + np.repeat(ends - np.cumsum(length), length)
            joined.append(self.strings[place].tobytes())
        return b"".join(joined).decode(errors="replace")


@lru_cache(maxsize=1)
def vocabulary(file: bytes) -> Vocabulary:
    """The vocabulary of a file's content, read once in each process."""
    return Vocabulary(file)


def encode(text: Column, path: str) -> Column:
    """Token ids of a text column.  A null text has none, like an empty one."""
    with open(path, "rb") as opened:
        file = opened.read()

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        known = vocabulary(file)
        ids = [known.encode(text.as_py() or "") for text in texts]
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([*ids, np.zeros(0, np.int32)]))

    return encoded.asNondeterministic()(text)  # else Spark encodes again wherever the ids are used


def decode(ids: Column, path: str) -> Column:
    """The texts of a column of token ids.  Null ids have an empty text."""
    with open(path, "rb") as opened:
        file = opened.read()

    @F.arrow_udf("string")
    def decoded(rows: pa.Array) -> pa.Array:
        known, flat = vocabulary(file), pc.fill_null(rows.flatten(), -1).to_numpy()
        ends = np.cumsum(pc.fill_null(pc.list_value_length(rows), 0).to_numpy())
        return pa.array([known.decode(flat[start:end]) for start, end in zip([0, *ends], ends)], pa.string())

    return decoded(ids)
