"""A trie of the beginnings that conversations share.

Each node stands for the conversations that start with the same turns.  It tells how
many there are, and how many words of theirs a shared cache of beginnings saves.

Conversations are sorted by their turns and cut into shards, so that those with a
common beginning lie together.  A task packs its shard into a double array: the child
of node ``n`` for turn ``t`` is ``BASE[n] + t``, and ``CHECK`` there holds ``n``.  Turns
have dense numbers within the shard.  All conversations then walk through the arrays at
once, a turn at a time.  Only nodes on the border of two shards lie in both; counts are
taken so that those of such a node add up over its shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import WORD
from tidemark.storage import checkpointed

#: Bytes of a turn's digest.
KEY_BYTES = 16

PARTS = """node string, parent_node string, conv_id long, depth long, parent_conv_id long, n_convs long,
    n_children long, n_leaves long, saved_words long, ends string"""

_SEARCHED_AT_ONCE = 1 << 16


class DoubleArray:
    """A trie of sequences of numbers from 0 on.  Node 0 is the root; free slots have ``check`` -1."""

    def __init__(self) -> None:
        self.base, self.check = np.zeros(1, np.int64), np.zeros(1, np.int64)
        self._all_used, self._nearly_used = 1, 1

    def _reserve(self, slots: int) -> None:
        more = max(slots - len(self.check), 0)
        if more:
            more = max(more, len(self.check))
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1, np.int64))

    def _free(self, count: int) -> np.ndarray:
        """The first ``count`` free slots."""
        found = []
        while count:
            self._reserve(self._all_used + count)
            slots = self._all_used + np.flatnonzero(self.check[self._all_used : self._all_used + 2 * count] < 0)[:count]
            self._all_used = slots[-1] + 1 if len(slots) == count else min(self._all_used + 2 * count, len(self.check))
            found.append(slots)
            count -= len(slots)
        return np.concatenate(found)

    def _room(self, steps: np.ndarray) -> int:
        """A base from which all steps lead to free slots."""
        first, apart = steps.min(), steps - steps.min()
        at, tried = self._nearly_used, max(1, _SEARCHED_AT_ONCE // len(steps))
        while True:
            self._reserve(at + 1024 + int(apart.max()) + 1)
            slots = at + np.flatnonzero(self.check[at : at + 1024] < 0)
            some = slots[:tried]
            fits = (self.check[some[:, None] + apart] < 0).all(axis=1)
            if fits.any():
                return int(some[fits.argmax()] - first)
            if at == self._nearly_used and len(slots) < 64:
                self._nearly_used += 1024
            at += 1024

    def add_children(self, parents: np.ndarray, steps: np.ndarray) -> None:
        """Children of nodes that have none yet.  Those of one parent follow each other."""
        start = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        size = np.diff(np.append(start, len(parents)))
        for first, count in zip(start[size > 1], size[size > 1]):
            own = steps[first : first + count]
            self.base[parents[first]] = base = self._room(own)
            self.check[base + own] = parents[first]
        alone = start[size == 1]
        if len(alone):
            slots = self._free(len(alone))
            self.base[parents[alone]] = slots - steps[alone]
            self.check[slots] = parents[alone]

    def child(self, nodes: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """The nodes that steps lead to from existing parents."""
        slots = self.base[nodes] + steps
        if (self.check[slots] != nodes).any():
            raise KeyError("no such child")
        return slots


def levels(ids: np.ndarray, start: np.ndarray, length: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth from 1 on, the sequences that reach it and their numbers there."""
    going, depth = np.flatnonzero(length > 0), 0
    while len(going):
        yield going, ids[start[going] + depth]
        depth += 1
        going = going[length[going] > depth]


def pack(ids: np.ndarray, start: np.ndarray, length: np.ndarray) -> DoubleArray:
    """The trie of sequences in which those with a common beginning follow each other."""
    trie, at = DoubleArray(), np.zeros(len(start), np.int64)
    for going, steps in levels(ids, start, length):
        parents = at[going]
        new = np.append(True, (parents[1:] != parents[:-1]) | (steps[1:] != steps[:-1]))
        trie.add_children(parents[new], steps[new])
        at[going] = trie.child(parents, steps)
    return trie


def _shard_nodes(shard: pa.Table, before: int, after: int) -> pa.RecordBatch:
    """Counts of all nodes of a shard.

    The first ``before`` turns of its first sequence are also the last of the shard before
    it ends with, and so are the first ``after`` turns of its last one in the next shard
    (-1 if there is no such shard).  Nodes of the shard before are counted there as nodes,
    while conversations count wherever they are.
    """
    keys = shard["keys"].to_pylist()
    length = np.array([len(k) // KEY_BYTES for k in keys])
    start = np.cumsum(length) - length
    joined = b"".join(keys)
    ids = pa.Array.from_buffers(pa.binary(KEY_BYTES), int(length.sum()), [None, pa.py_buffer(joined)]).dictionary_encode().indices.to_numpy()
    trie = pack(ids, start, length)

    turn_words = shard["words"].combine_chunks().flatten().to_numpy()
    copies, conv_ids = shard["copies"].to_numpy(), shard["conv_id"].to_numpy()
    size, at = len(trie.check), np.zeros(len(start), np.int64)
    n_convs, lowest, words, depths = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max), np.zeros(size, np.int64), np.zeros(size, np.int64)
    n_convs[0], lowest[0] = copies.sum(), conv_ids.min()
    rows, first_path, last_path = [np.zeros(1, np.int64)], [0], [0]
    for depth, (going, steps) in enumerate(levels(ids, start, length), 1):
        at[going] = slots = trie.child(at[going], steps)
        np.add.at(n_convs, slots, copies[going])
        np.minimum.at(lowest, slots, conv_ids[going])
        words[slots], depths[slots] = turn_words[start[going] + depth - 1], depth
        rows.append(slots[np.append(True, slots[1:] != slots[:-1])])
        if going[0] == 0:
            first_path.append(slots[0])
        if going[-1] == len(start) - 1:
            last_path.append(slots[-1])

    own = np.ones(size, np.int64)
    own[first_path[: before + 1]] = 0
    nodes = np.concatenate(rows)
    below_root, parent = nodes[1:], trie.check
    n_children, has_child = np.zeros(size, np.int64), np.zeros(size, bool)
    np.add.at(n_children, parent[below_root], own[below_root])
    has_child[parent[below_root]] = True
    if after == length[-1]:  # the next shard goes on where this one ends
        has_child[last_path[-1]] = True
    n_leaves, saved = (~has_child).astype(np.int64), (n_convs - own) * words
    for level in reversed(rows[1:]):
        np.add.at(n_leaves, parent[level], n_leaves[level])
        np.add.at(saved, parent[level], saved[level])

    names, ends = np.full(size, None, object), np.full(size, None, object)
    for path, sequence, shared in ((first_path, keys[0], before), (last_path, keys[-1], after)):
        digest = hashlib.blake2b(digest_size=KEY_BYTES)
        for depth in range(shared + 1):
            digest.update(sequence[max(depth - 1, 0) * KEY_BYTES : depth * KEY_BYTES])
            names[path[depth]] = digest.hexdigest()
    ends[at] = shard["sequence"].to_pylist()
    above = parent[nodes]
    parent_names, parent_ids = names[above], lowest[above].astype(object)
    parent_names[0] = parent_ids[0] = None
    parent_ids[[name is not None for name in parent_names]] = None  # settled once the parent's shards are added up
    columns = [names[nodes], parent_names, lowest[nodes], depths[nodes], parent_ids, n_convs[nodes], n_children[nodes], n_leaves[nodes], saved[nodes], ends[nodes]]
    types = [pa.string(), pa.string(), *[pa.int64()] * 7, pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [part.split()[0] for part in PARTS.split(",")])


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``sequence``, ``keys`` and ``words`` of each conversation, stored.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns go by ``turn``, null
    first; those of equal number have a fixed order.  A null role or text counts as an empty
    one, and turns without a conversation are left out.  ``conversations`` may name, by
    ``conv_id``, some that have no turns.

    ``keys`` joins the digests of the turns, and ``sequence`` is a digest of these: it is
    equal for conversations with equal turns.  Texts don't move, but the keys of one
    conversation come together in one row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.left(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), F.lit(2 * KEY_BYTES)))
    said = F.struct("turn", key.alias("key"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    rows = turns.select("conv_id", said.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["said"].dataType).alias("said")))
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    keys = F.unhex(F.array_join(F.transform("said", lambda s: F.hex(s["key"])), ""))
    whole = whole.select(F.col("conv_id").cast("long").alias("conv_id"), keys.alias("keys"), F.col("said.words").alias("words"))
    return checkpointed(whole.select("conv_id", F.left(F.sha2("keys", 256), F.lit(2 * KEY_BYTES)).alias("sequence"), "keys", "words"))


def _borders(shards: DataFrame) -> dict[int, tuple[int, int]]:
    """For each shard, how many turns its first sequence shares with the shard before, and its last with the next."""

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if len(batch):
                first, last = first or batch.slice(0, 1), batch.slice(len(batch) - 1)
        if first:
            yield pa.RecordBatch.from_arrays([first["shard"], first["keys"], last["keys"]], ["shard", "first", "last"])

    shared, names, before = [-1], [], None
    for shard, first, last in shards.select("shard", "keys").mapInArrow(ends, "shard int, first binary, last binary").orderBy("shard").toLocalIterator():
        if before is not None:
            shared.append(len(commonprefix([before, bytes(first)])) // KEY_BYTES)
        names.append(shard)
        before = bytes(last)
    return dict(zip(names, zip(shared, [*shared[1:], -1])))


def prefix_nodes(sequences: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations of ``turn_sequences``.

    A node is named by its smallest member ``conv_id`` and its ``depth`` in turns; the root
    has depth 0 and no ``parent_conv_id``.  ``n_convs`` counts members, ``n_children`` longer
    beginnings by one turn, and ``n_leaves`` nodes without children from here down.
    ``saved_words`` is what repeats of the members' turns come to, from here down.  ``ends``
    is the ``sequence`` of the members that end here, or null.  Without conversations there
    is no node.
    """
    distinct = sequences.groupBy("sequence", "keys", "words").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    shards = checkpointed(distinct.repartitionByRange("keys").sortWithinPartitions("keys").withColumn("shard", F.spark_partition_id()))
    borders = _borders(shards)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if len(batch)]
        if held:
            yield _shard_nodes(pa.Table.from_batches(held), *borders[held[0]["shard"][0].as_py()])

    parts = checkpointed(shards.mapInArrow(count, PARTS))
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_words")]
    shared = parts.where("node is not null").groupBy("node", "parent_node", "depth").agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends").alias("ends"))
    shared = checkpointed(shared.withColumn("parent_conv_id", F.lit(None).cast("long")))
    nodes = parts.where("node is null").unionByName(shared)
    parents = shared.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("settled"))
    settled = nodes.where("parent_node is not null").join(parents, "parent_node").withColumn("parent_conv_id", F.col("settled"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words", "ends"]
    return nodes.where("parent_node is null").select(columns).unionByName(settled.select(columns))
