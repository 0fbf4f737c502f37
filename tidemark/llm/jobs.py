"""One runnable job per corpus operator: ``job(spark, source_dir) -> DataFrame``.

Each job applies its operator to a whole table of the source folder, which holds
``documents``, ``labels``, ``embeddings``, ``pages`` and ``conversations`` as
Parquet tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, language, mixing, neighbours, packing, prefix_trie, quality_rules, resampling, secrets, simhash, warc, whitening
from tidemark.llm.digests import digest_of_sorted
from tidemark.sources.raw import read_table
from tidemark.storage import checkpointed, new_run_dir

#: Documents are tokenised with the vocabulary of this file in ``TOKENIZER_DIR``.
VOCABULARY = "byte_bpe_50k.json"


def vocabulary_path() -> str:
    """The vocabulary's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from the four fifths that aren't held out."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    trees = language.fit(docs.where(~held_out).select("doc_id", "text", "lang"))
    told = language.predict(trees, F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), told.alias("told")).select("doc_id", "held_out", "told.*")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a digest of the spans of the first three kinds."""
    found = secrets.find_secrets(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    found = found.select("document.doc_id", "secrets")  # a step of its own, so that Spark sees that texts aren't used
    base = [rule.kind for rule in secrets.RULES[:3]]
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(
        "doc_id",
        *(of_kind(kind).alias(f"n_{kind}") for kind in base),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are kept when resampling towards those labelled as good."""
    good = resampling.sample_good(read_table(spark, source_dir, "labels"))
    return resampling.resample(read_table(spark, source_dir, "documents"), good)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read_table(spark, source_dir, "documents"), shingle_words=3, radius=3)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth."""
    return neighbours.nearest_neighbours(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 in turn takes of every document."""
    mixed = mixing.mix(read_table(spark, source_dir, "documents"), weights=(1, 2, 3), most_repeats=3)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages as WARC, give every record its own gzip member, and read all records back."""
    folder = new_run_dir(spark, "warc")
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = warc.unrepeated(read_table(spark, source_dir, "pages"))
    written = checkpointed(warc.write_archives(pages, f"{folder}/streams", date))
    index = checkpointed(warc.normalise(written, f"{folder}/records"))
    return warc.read_pages(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts behind the quality rules for every document, and whether the rules keep it."""
    checked = quality_rules.apply_rules(read_table(spark, source_dir, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return checked.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("rejected_by").isNull()).drop("rejected_by")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every tokenised document lies in sequences of 1024 tokens."""
    pieces = packing.pack_documents(read_table(spark, source_dir, "documents"), vocabulary_path(), capacity=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of the text that they decode to."""
    path = vocabulary_path()
    encoded = read_table(spark, source_dir, "documents").select("doc_id", bpe.encode(F.col("text"), path).alias("ids"))
    joined = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(joined, 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), path), 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding along the 16 strongest components, whitened, one row a component."""
    table = whitening.gridded(read_table(spark, source_dir, "embeddings")).where("grid is not null")
    grids = whitening.distinct_grids(table)
    fitted = whitening.fit(grids, most=16)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None:
        return spark.createDataFrame([], columns)
    explained = F.array(*(F.lit(float(v / fitted.total_variance)) for v in fitted.variances))
    rows = table.select("vec_id", whitening.whiten(fitted, F.col("grid")).alias("found"))
    return rows.select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(whitening.identity_error(fitted, grids)).alias("identity_error"),
    )


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of conversations, with what sharing it saves and a digest of the conversations that end there.

    ``conversations`` names all of them by ``conv_id``, also those without turns.
    """
    sequences = prefix_trie.turn_sequences(turns, conversations)
    nodes = prefix_trie.prefix_nodes(sequences)
    digests = digest_of_sorted(sequences, "sequence", "conv_id").withColumn("ending", F.lit(True))
    # Nodes where none ends are joined by their own id, so that they don't meet in one task.
    name = F.coalesce("ends", F.col("conv_id").cast("string"))
    found = nodes.join(digests, (name == F.col("sequence")) & (F.col("ends").isNotNull() == F.col("ending")), "left")
    none = hashlib.sha256().hexdigest()
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_words").alias("saved_tokens"),
        F.coalesce("sha256", F.lit(none)).alias("ends_sha256"),
    )
