"""Byte pair encoding against the tokenizers library, on texts made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import bpe, jobs
from tidemark.llm.jobs import vocabulary_path

ODD_TEXTS = [None, "", " ", "\n\n \t a", "a<|endoftext|><|endoftext|> b", "it's  we'll ", "naïve 東京 \U0001f600", "՘ ꟎", "x" * 70_000, " " * 300_000, "word " * 120_000]


@pytest.fixture(scope="module")
def vocabulary():
    with open(vocabulary_path(), "rb") as file:
        return bpe.Vocabulary(file.read())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path())


def test_ids_equal_those_of_the_library(vocabulary, library):
    rng = random.Random(1)
    draw = lambda: chr(rng.choice([rng.randrange(32, 127), 32, 10, rng.randrange(0x300, 0xD800), rng.randrange(0xE000, 0x110000)]))
    for text in ["".join(draw() for _ in range(rng.randrange(60))) for _ in range(500)]:
        ids = vocabulary.encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert vocabulary.decode(ids) == text


def test_characters_split_as_in_the_library(vocabulary):
    for start in range(0, 0x30000, 0x400):
        if not 0xD800 <= start < 0xE000:
            text = "".join(f"a{chr(c)}1{chr(c)}{chr(c)}. " for c in range(start, start + 0x400))
            assert sum(vocabulary.words(text), []) == [text[a:b] for _, (a, b) in vocabulary.splitter.pre_tokenize_str(text)]


def test_merge_takes_the_lowest_rank_first_and_then_the_leftmost():
    merges = {(0, 1): (1, 2), (1, 0): (0, 3), (2, 2): (2, 4), (0, 3): (3, 5)}
    assert bpe.merge([0, 1, 0, 1], merges) == (5, 1)
    assert bpe.merge([1, 0, 0, 1], merges) == (3, 2)
    assert bpe.merge([], merges) == () and bpe.merge([1], merges) == (1,)


def test_columns_of_odd_texts_and_unknown_ids(spark, library):
    rows = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    path = vocabulary_path()
    encoded = rows.select("doc_id", "text", bpe.encode(F.col("text"), path).alias("ids"))
    for row in encoded.withColumn("decoded", bpe.decode(F.col("ids"), path)).collect():
        assert row["ids"] == library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["decoded"] == (row["text"] or "")
    few = spark.createDataFrame([([64, -1, 999_999],), (None,), ([],), ([None],)], "ids array<int>").select(bpe.decode(F.col("ids"), path).alias("text"))
    assert [r["text"] for r in few.collect()] == ["a", "", "", ""]


def test_documents_are_digested(spark, library, tmp_path):
    rows = list(enumerate(ODD_TEXTS[:8]))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    hexed = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = set()
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.add((doc_id, len(ids), hexed(",".join(map(str, ids))), hexed(text or "")))
    assert {tuple(r) for r in jobs.encoded_documents(spark, str(tmp_path)).collect()} == expected
