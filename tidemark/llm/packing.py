"""Packing tokenised documents into training sequences of balanced attention cost.

Attention within a document costs a part that grows with its length and a part
that grows with the square.  Documents are taken in descending length, and each
goes to the sequence of the lowest cost so far that has room.  A document that
doesn't fit there whole is cut, and its rest goes on to the next such sequence,
so that only the last sequence or so of a block is padded.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tidemark.llm.bpe import WORDS, Vocabulary, vocabulary

#: Texts with so many blanks or line breaks in a row are more than ``tiktoken`` can split.
_LONG_BLANK = re.compile(r"\s{10000}")

#: Follows each document.
END_ID = 0

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=1)
def _encoding(file: bytes) -> tuple[Vocabulary, tiktoken.Encoding]:
    """The vocabulary, and the same for ``tiktoken``, which is several times as fast."""
    known = vocabulary(file)
    ids = [*known.byte_ids, *(new for _, new in sorted(known.merges.values()))]
    if sorted(known.byte_ids) != list(range(256)) or ids[256:] != list(range(256, len(ids))):
        raise ValueError("the vocabulary's ids don't follow its merges")
    return known, tiktoken.Encoding("byte_bpe", pat_str=WORDS.pattern, mergeable_ranks={known.string(i): i for i in ids}, special_tokens=known.added)


def _ids(file: bytes, text: str) -> np.ndarray:
    known, encoding = _encoding(file)
    return known.encode(text) if _LONG_BLANK.search(text) else encoding.encode_to_numpy(text, allowed_special="all")


def attention_cost(tokens: int, model_width: int = 4096) -> float:
    """Work of a transformer layer on a document's piece, in units of one token's linear part."""
    return tokens + tokens * tokens / (6 * model_width)


def assign(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places in sequences for documents of these lengths.

    Returns (document, start in it, length, sequence, offset in it) of each
    piece.  What fills whole sequences is cut off first; the rests share as few
    sequences as can hold them.
    """
    pieces, rests, sequence = [], [], 0
    for document, length in enumerate(lengths):
        for start in range(0, length - capacity + 1, capacity):
            pieces.append((document, start, capacity, sequence, 0))
            sequence += 1
        if length % capacity:
            rests.append((-(length % capacity), document))
    open_sequences = [(0.0, sequence + i) for i in range(-(sum(r for r, _ in rests) // capacity))]
    filled = dict.fromkeys((s for _, s in open_sequences), 0)
    for rest, document in sorted(rests):
        rest = -rest
        while rest:
            cost, at = open_sequences[0]
            taken = min(rest, capacity - filled[at])
            pieces.append((document, lengths[document] - rest, taken, at, filled[at]))
            filled[at] += taken
            rest -= taken
            if filled[at] < capacity:
                heapq.heapreplace(open_sequences, (cost + attention_cost(taken), at))
            else:
                heapq.heappop(open_sequences)
    return pieces


def pack_documents(docs: DataFrame, path: str, capacity: int = 1024, block_tokens: int = 4_000_000) -> DataFrame:
    """Token pieces of each document with their place in sequences of at most ``capacity`` tokens.

    ``path`` is that of a byte-level BPE vocabulary (see ``tidemark.llm.bpe``),
    read on the driver.  A document's tokens are its text's and a final id 0; a
    null text counts as empty.  ``ids`` holds a piece's tokens as little-endian
    32-bit integers.  Repeated rows and rows without an id are packed like others.

    Documents are packed in blocks of about ``block_tokens`` tokens as they are
    read, so nothing is shuffled and a task holds one block.  ``sequence_id``
    carries the number of the Spark partition in its upper half.
    """
    with open(path, "rb") as opened:
        file = opened.read()

    def place(ids: list, tokens: list[np.ndarray], first: int) -> tuple[pa.RecordBatch, int]:
        pieces = assign([len(t) for t in tokens], capacity)
        document, start, length, sequence, offset = map(list, zip(*pieces))
        rows = {
            "doc_id": pa.array([ids[d] for d in document], pa.int64()),
            "start": start,
            "length": length,
            "ids": pa.array([tokens[d][s : s + n].tobytes() for d, s, n in zip(document, start, length)], pa.binary()),
            "doc_tokens": [len(tokens[d]) for d in document],
            "sequence_id": [first + s for s in sequence],
            "offset": offset,
        }
        return pa.RecordBatch.from_pydict(rows), first + max(sequence) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, ids, tokens, held = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                own = _ids(file, text.as_py() or "")
                ids.append(doc_id.as_py())
                tokens.append(np.append(own, END_ID).astype("<u4"))
                held += len(tokens[-1])
                if held >= block_tokens:
                    rows, sequence = place(ids, tokens, sequence)
                    yield rows
                    ids, tokens, held = [], [], 0
        if ids:
            yield place(ids, tokens, sequence)[0]

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pack, PIECES)
