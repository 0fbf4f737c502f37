"""Conversations in reply order, with quoted text linked to its source and left out.

Replies often repeat what they answer, as lines behind one ``>`` for each level of
quoting.  Such passages are hashed and looked up among what the conversation's
messages said themselves, which shows who answers whom.  Where a quote was trimmed
or has comments between its lines, its sentences and lines are looked up instead.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm.components import connected_components
from tidemark.storage import checkpointed

_QUOTED = re.compile(r"\s*((?:>\s*)+)(.*)", re.DOTALL)
_SENTENCE_END = re.compile(r"(?<=[.!?]) | ?\[?(?:\.{3}|…)\]? ?|(?<=[。！？])")


def _hash(words: str) -> int:
    return xxh64_intdigest(words) - (1 << 63)


def passages(text: str | None) -> tuple[str, list[tuple[int, list[int]]]]:
    """A message's own text, and level and hashes of each passage in it.

    A passage is a run of lines of one quote level (0: not quoted) without a blank
    line.  Its first hash is that of the whole; those of its sentences and lines
    follow.  Case and white space don't count, so re-wrapped quotes still match.
    """
    own, found, run, run_level = [], [], [], 0

    def close() -> None:
        lines = [" ".join(line.lower().split()) for line in run]
        whole = " ".join(filter(None, lines))
        if whole:
            parts = {part for part in (*_SENTENCE_END.split(whole), *lines) if part and any(map(str.isalnum, part))}
            found.append((run_level, [_hash(whole), *map(_hash, parts - {whole})]))
        run.clear()

    for line in (text or "").split("\n"):
        quoted = _QUOTED.match(line)
        level, rest = (quoted[1].count(">"), quoted[2]) if quoted else (0, line)
        if level != run_level or not rest.strip():
            close()
        run_level = level
        run.append(rest)
        if not level:
            own.append(line)
    close()
    return "\n".join(own).strip("\n"), found


def parsed(text: Column) -> Column:
    """``own`` text and ``passages`` (``level``, ``hashes``) of a message column."""

    @F.arrow_udf("own string, passages array<struct<level: int, hashes: array<long>>>")
    def parse(texts: pa.Array) -> pa.Array:
        own, found = zip(*(passages(t.as_py()) for t in texts)) if len(texts) else ((), ())
        kind = pa.list_(pa.struct([("level", pa.int32()), ("hashes", pa.list_(pa.int64()))]))
        return pa.StructArray.from_arrays([pa.array(own, pa.string()), pa.array([[{"level": a, "hashes": b} for a, b in f] for f in found], kind)], ["own", "passages"])

    return parse(text)


def reply_order(messages: DataFrame) -> DataFrame:
    """Messages without quotes, sorted by conversation, thread and turn.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A quoted passage
    comes from the first message of the conversation that said it itself, as a
    passage or else as a sentence or line.  If none said the whole, it comes from
    the latest of the first messages that said its sentences and lines.  A message replies to the latest earlier source among the passages of its lowest
    quote level that has one (``reply_to``, a turn; null without one).  Messages
    joined by replies form a thread, named by its first turn, and every reply
    comes after what it answers.  ``n_quotes`` counts quoted passages and
    ``n_linked`` those whose source was found.

    Null and empty texts say and quote nothing.  Rows without ``conv_id`` or
    ``turn`` are threads of their own.  Repeated rows stay repeated.
    """
    said = checkpointed(messages.select("conv_id", "turn", "role", parsed(F.col("text")).alias("p")).select("conv_id", "turn", "role", "p.*"))
    once = said.where("conv_id is not null and turn is not null").select("conv_id", "turn", "passages").distinct()  # repeated rows quote once
    each = once.select("conv_id", "turn", F.explode("passages").alias("p"))
    parts = each.select("conv_id", "turn", "p.level", F.col("p.hashes")[0].alias("hash"), F.explode("p.hashes").alias("part"))
    first = parts.where("level = 0").groupBy("conv_id", "part").agg(F.min("turn").alias("said"), F.min(F.expr("if(part = hash, turn, null)")).alias("said_whole"))
    quoted = parts.where("level > 0").groupBy("conv_id", "turn", "level", "hash", "part").agg(F.count("*").alias("n"))
    latest = lambda source, where: F.max(F.when(F.expr(f"{source} < turn and {where}"), F.col(source)))
    source = F.coalesce(latest("said_whole", "part = hash"), latest("said", "part = hash"), latest("said", "true"))
    linked = quoted.join(first, ["conv_id", "part"], "left").groupBy("conv_id", "turn", "level", "hash").agg(F.max("n").alias("n"), source.alias("source")).where("source is not null")
    nearest = F.max(F.struct(-F.col("level"), "source"))["source"]
    replies = checkpointed(linked.groupBy("conv_id", "turn").agg(nearest.alias("reply_to"), F.sum("n").alias("n_linked")))

    node = lambda turn: F.xxhash64("conv_id", turn)
    grouped = connected_components(replies.select(node("turn").alias("a"), node("reply_to").alias("b")))
    turns = replies.select("conv_id", "turn").union(replies.select("conv_id", "reply_to")).distinct()
    member = turns.join(grouped, node("turn") == F.col("node")).select("conv_id", "turn", "component")
    start = member.groupBy("component").agg(F.min("turn").alias("thread"))
    threads = member.join(start, "component").select("conv_id", "turn", "thread")

    whole = said.join(threads, ["conv_id", "turn"], "left").join(replies, ["conv_id", "turn"], "left")
    return whole.select(
        "conv_id",
        F.coalesce("thread", "turn").alias("thread"),
        "turn",
        "role",
        F.col("own").alias("text"),
        "reply_to",
        F.size(F.filter("passages", lambda p: p["level"] > 0)).alias("n_quotes"),
        F.coalesce("n_linked", F.lit(0)).alias("n_linked"),
    ).orderBy("conv_id", "thread", "turn")
