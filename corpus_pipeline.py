"""From crawled documents to packed training sequences.

Good documents are kept, one of each group of near duplicates stays, secrets are
masked, sources are mixed to their weights, and the rest is tokenised and packed.
Each stage's result is written before the next one reads it, so a lost executor
costs no more than the stage that it worked on.

A stage takes (spark, docs, source_dir) and returns ``docs`` changed, with the
same columns; the last returns pieces of token sequences.  Ids are taken to be
unique: rows that repeat an id share its fate, and rows without one are judged by
their text alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import mixing, packing, resampling, secrets, simhash
from tidemark.llm.jobs import vocabulary_path
from tidemark.sources.raw import read_table
from tidemark.storage import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents that resampling towards those labelled as good keeps.

    Null and empty texts stay, unless noise puts them below the cut.
    """
    return resampling.resampled(docs, resampling.sample_good(read_table(spark, source_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Documents without words are near duplicates of each other.  Rows without an id stay.
    """
    found = simhash.near_duplicates(docs, shingle_words=3, radius=3)
    return docs.join(found.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked and ``n_chars`` counted anew where that changed."""
    found = secrets.find_secrets(docs)
    text = secrets.redacted(F.col("document.text"), F.col("secrets"))
    changed = {"text": text, "n_chars": F.when(F.size("secrets") > 0, F.length(text).cast("long")).otherwise(F.col("document.n_chars"))}
    return found.select(*(changed.get(name, F.col("document")[name]).alias(name) for name in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Each document as often as the mix with source weights 1, 2, 3 in turn takes it."""
    mixed = mixing.mix(docs, weights=(1, 2, 3), most_repeats=3)
    taken = mixed.where("copies > 0").groupBy(F.col("doc_id").alias("of")).agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct("*").alias("document")).join(taken, F.col("document.doc_id").eqNullSafe(F.col("of")))
    return rows.select(F.explode(F.array_repeat("document", F.col("copies").cast("int"))).alias("document")).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pieces of the tokenised documents with their place in sequences of 1024 tokens."""
    return packing.pack_documents(docs, vocabulary_path(), capacity=1024)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of the source folder."""
    folder, docs = new_run_dir(spark, "corpus"), read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
