"""Neighbours, web archives, conversations and the pipeline, on small rows made up for the tests."""

import base64
import gzip
import hashlib
import os
import random

import numpy as np
from pyarrow import fs
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import neighbours, quotes, warc
from tidemark.storage import checkpointed, new_run_dir


def test_neighbours_are_found_and_exact_where_all_are_ranked(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:1200] = vectors[99]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9050, [0.0] * 16), (9100, [float("nan")] + [1.0] * 15), (9150, [None] + [1.0] * 15), (9200, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    index = neighbours.Index(pivots=64, posted=24, share=0.2, least=50, block_rows=900)
    found = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0, 5, index).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        near = np.round(unit @ unit[query], 9)
        best = [i for i in np.lexsort((np.arange(3000), -near)) if i != query][:5]
        hits += len({i for i, _ in found[query]} & set(best))
        assert all(abs(unit[i] @ unit[query] - score) < 1e-12 for i, score in found[query])
    assert set(found) == set(range(0, 3000, 50)) and hits >= 0.9 * 5 * 60
    assert [i for i, _ in found[100]] == [99, 101, 102, 103, 104]
    few = neighbours.nearest_neighbours(table.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert {r["vec_id"] for r in few} == {1, 2} and neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_neighbours_are_found_among_many_near_copies(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(6000, 32))
    vectors[:2000] = (vectors[0] + 1e-4 * rng.normal(size=(2000, 32))) * rng.uniform(0.5, 2, (2000, 1))  # equal up to noise and scale
    vectors = vectors[rng.permutation(6000)].astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = {True: [], False: []}
    for query in range(0, 6000, 20):
        near = unit @ unit[query]
        near[query] = -2
        hits[near.max() > 0.999].append(len(found[query] & set(np.argsort(-near)[:5].tolist())) / 5)
    assert len(hits[True]) > 50 and min(np.mean(hits[True]), np.mean(hits[False])) > 0.97


def test_blocks_are_ranked_by_footrule_and_then_by_cosine():
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 12))
    vectors[:120] = (vectors[0] + 1e-6 * rng.normal(size=(120, 12))) * rng.uniform(0.5, 2, (120, 1))  # equal up to noise and scale
    vectors, ids = vectors.astype(np.float32), rng.permutation(400)
    vectors[-1] *= np.float32(1e-12)
    index = neighbours.Index(pivots=30, posted=9, share=0.1, least=20)
    pivots = neighbours.spread_out(vectors, index.pivots)
    places = [{p: at for at, p in enumerate(own)} for own in neighbours.nearest_pivots(vectors.astype(float), pivots, index.posted).tolist()]

    def score(a, b):
        return sum(index.posted - max(a[p], b[p]) for p in a.keys() & b.keys())

    want = []
    for query in range(0, 400, 9):
        near = [score(places[query], other) for other in places]
        cut = sorted(near, reverse=True)[40] - index.posted
        exact = vectors.astype(float), vectors[query].astype(float)
        cosine = (exact[0] * exact[1]).sum(axis=1) / (np.sqrt((exact[0] ** 2).sum(axis=1)) * np.sqrt((exact[1] ** 2).sum()))
        found = sorted((-cosine[i], ids[i]) for i in range(400) if near[i] >= cut and i != query)
        want += [(ids[query], i, -far) for far, i in found[:5]]
    found = neighbours.search_block(vectors[::9], ids[::9], vectors, ids, pivots, 5, index)
    assert list(found.itertuples(index=False, name=None)) == want
    none = neighbours.search_block(vectors[:1], ids[:1], vectors[:1], ids[:1], pivots, 5, index)
    assert none.empty and neighbours.search_block(vectors[:0], ids[:0], vectors, ids, pivots, 5, index).empty


def test_repeated_vectors_take_one_place_each(spark):
    vectors = np.random.default_rng(4).normal(size=(40, 8)).tolist()
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors) for _ in range(7)], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") < 10).groupBy("query_id").agg(F.count_distinct("vec_id").alias("n"), F.max("rank").alias("last"))
    assert sorted(map(tuple, found.collect())) == [(i, 5, 5) for i in range(10)]


def test_archives_give_back_every_page(spark):
    long = "".join(random.Random(2).choices("abc \r\n<>", k=300_000))
    html = ["<p>a</p>", None, "", "<p>a</p>", "é\r\n\r\nWARC/1.1\r\n", long, "<p>a</p>"]
    pages = spark.createDataFrame([(i * 10, f"http://x/{i}\r\n y" if i else None, h, "clash") for i, h in enumerate(html)], "page_id long, url string, html string, refers_to string")
    folder = new_run_dir(spark, "warc-test")
    written = checkpointed(warc.write_archives(warc.unrepeated(pages).coalesce(1), f"{folder}/a", "2020-01-01T00:00:00Z", archive_bytes=100_000))
    index = checkpointed(warc.normalise(written, f"{folder}/b"))
    found = {r["page_id"]: r for r in warc.read_pages(index).collect()}
    for i, text in enumerate(html):
        payload, row = (text or "").encode(), found[i * 10]
        newest = max(j for j, other in enumerate(html) if (other or "") == (text or ""))
        assert row["payload_bytes"] == len(payload) and row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row["record_type"], row["refers_to"]) == (("response", None) if newest == i else ("revisit", newest * 10))
    rows = sorted(index.collect())
    for path in {r["path"] for r in rows}:
        store, inner = fs.FileSystem.from_uri(path)
        members = [r for r in rows if r["path"] == path]
        data = store.open_input_file(inner).read()
        assert sum(r["length"] for r in members) == len(data) and gzip.decompress(data).count(b"\r\nWARC-Type: ") == len(members)
        beside = store.open_input_file(f"{inner}.idx").read().decode().splitlines()
        assert beside == [f"{r['offset']} {r['length']} {r['record_id']}" for r in members]
    assert warc.unrepeated(pages, least_bytes=5).where("refers_to is not null").count() == 2
    assert warc.read_pages(warc.normalise(warc.write_archives(warc.unrepeated(pages.limit(0)), folder, "x"), folder)).count() == 0


def test_replies_follow_what_they_quote(spark):
    # Turns of a conversation made up for the test.
    turns = [
        (1, 0, "Where is the harbour?\nAnd when does the ship leave?"),
        (1, 1, "Is there food on board?"),
        (1, 2, "> where is   the HARBOUR?\n> And when does the ship\n> leave?\nAt noon, in the east."),
        (1, 3, ">> Where is the harbour? And when does the ship leave?\n> At noon, in the east.\n\nThanks!"),
        (1, 4, "> Is there food on board?\nYes."),
        (1, 5, "> Never said by anyone\nWhat?"),
        (2, 0, "At noon, in the east."),
        (2, 1, None),
        (2, 1, None),
        (None, None, "> a"),
    ]
    rows = spark.createDataFrame([(c, t, "user", text) for c, t, text in turns], "conv_id long, turn long, role string, text string")
    found = [(r["thread"], r["turn"], r["reply_to"], r["n_quotes"], r["n_linked"], r["text"]) for r in quotes.reply_order(rows).collect()]
    assert found == [
        (None, None, None, 1, 0, ""),
        (0, 0, None, 0, 0, turns[0][2]),
        (0, 2, 0, 1, 1, "At noon, in the east."),
        (0, 3, 2, 2, 2, "Thanks!"),
        (1, 1, None, 0, 0, turns[1][2]),
        (1, 4, 1, 1, 1, "Yes."),
        (5, 5, None, 1, 0, "What?"),
        (0, 0, None, 0, 0, turns[6][2]),
        (1, 1, None, 0, 0, ""),
        (1, 1, None, 0, 0, ""),
    ]
    assert quotes.reply_order(rows.limit(0)).count() == 0


def test_trimmed_and_interleaved_quotes_find_their_source(spark):
    # Turns of a conversation made up for the test.
    turns = [
        "Thanks. Hello all.",
        "The ship leaves at noon. Bring a coat,\nas it is cold\non deck. Thanks. Who has the tickets?",
        "> Bring a coat, as it\n> is cold on deck.\nI will.",
        "> as it is cold\nHow cold?\n> Who has the tickets?\nI have them.",
        "> The ship leaves at noon. [...] Thanks.\nSee you there.",
        "> The ship leaves at night.\nReally?",
        "> I have them.\nGood.",
    ]
    rows = spark.createDataFrame([(1, t, "user", text) for t, text in enumerate(turns)], "conv_id long, turn long, role string, text string")
    found = {r["turn"]: (r["thread"], r["reply_to"], r["n_quotes"], r["n_linked"]) for r in quotes.reply_order(rows).collect()}
    assert found == {0: (0, None, 0, 0), 1: (1, None, 0, 0), 2: (1, 1, 1, 1), 3: (1, 1, 2, 2), 4: (1, 1, 1, 1), 5: (5, None, 1, 0), 6: (1, 3, 1, 1)}


def test_pipeline_stages_keep_columns_and_take_effect(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{source}/documents.parquet").withColumn("secrets", F.lit(1))
    good = corpus_pipeline.keep_good(spark, docs, source)
    single = checkpointed(corpus_pipeline.drop_near_duplicates(spark, good, source))
    masked = checkpointed(corpus_pipeline.mask_secrets(spark, single, source))
    mixed = checkpointed(corpus_pipeline.mix_sources(spark, masked, source))
    assert good.schema == docs.schema and {tuple(d.columns) for d in (single, masked, mixed)} == {tuple(docs.columns)}
    assert docs.count() > good.count() > single.count() == masked.count()
    assert single.where("text is not null").groupBy("text").count().where("count > 1").count() == 0
    assert masked.where("text like '%[secret]%'").count() > 0 and masked.where("n_chars <> length(text) and text like '%[secret]%'").count() == 0
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
    packed = corpus_pipeline.pack(spark, mixed, source)
    assert packed.select("doc_id").distinct().count() == mixed.select("doc_id").distinct().count()
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, source).count() == 0


def test_repeated_replies_count_their_links_once(spark):
    # Made-up messages: the reply is stored twice.
    rows = [(1, 0, "user", "Where is the ship?"), *[(1, 1, "user", "> Where is the ship?\nIn the harbour.")] * 2]
    found = quotes.reply_order(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert [(r["turn"], r["n_quotes"], r["n_linked"]) for r in found] == [(0, 0, 0), (1, 1, 1), (1, 1, 1)]
