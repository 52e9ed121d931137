"""Each operator applied to a whole source folder, with production parameters.

A source folder holds ``documents``, ``labels``, ``pages`` and ``benchmark`` as Parquet.  Every
function takes ``(spark, source_dir)`` and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm import bpe, decontaminate, exact, html, lines, minhash, passages, phrases, secrets, simhash, toxicity
from sheaf.session import scratch_path

#: Labelled documents that the toxicity classifier is fitted on, at most.
TRAINING_ROWS = 8000


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def vocabulary_path() -> str:
    """The word-level BPE vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(key: str = "doc_id") -> F.Column:
    """Whether a document is kept out of training: a fifth of them, by a checksum of the key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.Classifier:
    """Fit the classifier on a bounded sample of the labelled documents that are not held out."""
    sample = (
        labels.where(F.col("toxic").isNotNull() & ~held_out())
        .select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "toxic")
        .limit(TRAINING_ROWS)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return toxicity.fit_toxicity(labelled, most_rows=TRAINING_ROWS)


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out to measure it."""
    docs = _read(spark, source_dir, "documents")
    model = fit_toxicity(docs, _read(spark, source_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere, as a digest."""
    return passages.remove_repeats(_read(spark, source_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def extract_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = _read(spark, source_dir, "pages")
    found = pages.select("page_id", "url", html.extract_text(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def scan_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: how many of each kind, and where."""
    found = _read(spark, source_dir, "documents").select(
        "doc_id", secrets.find_secrets(F.col("text")).alias("found")
    )
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    listed = F.array_join(F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.withColumn("spans", listed).select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2("spans", 256).alias("base_sha256"),
        "spans",
    )


def encode_documents(docs: DataFrame) -> DataFrame:
    """Token counts and digests of the ids and of the text decoded from them."""
    vocabulary = bpe.vocabulary(docs.sparkSession, vocabulary_path())
    encoded = docs.select("doc_id", bpe.encode_and_decode(F.col("text"), vocabulary).alias("r"))
    return encoded.select(
        "doc_id",
        (F.octet_length("r.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("r.ids", 256).alias("ids_sha256"),
        F.sha2("r.text", 256).alias("decoded_sha256"),
    )


def encode_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded with a public vocabulary and decoded again."""
    return encode_documents(_read(spark, source_dir, "documents"))


def deduplicate_exactly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the row kept for its text, by way of a new digest index."""
    path = scratch_path(spark, "digest-index")
    index = exact.DigestIndex(spark, path.rsplit("/", 1)[1].replace("-", "_"), path)
    return index.add(_read(spark, source_dir, "documents"))


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint and the near-duplicate group it belongs to."""
    return simhash.near_duplicates(_read(spark, source_dir, "documents"))


def find_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document lies inside benchmark passages, and of which items."""
    found = decontaminate.contamination(
        _read(spark, source_dir, "documents"), _read(spark, source_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def remove_repeated_line_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without runs of lines, 50 words or longer, that occurred before."""
    return lines.remove_repeated_lines(_read(spark, source_dir, "documents")).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def link_similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its group of texts that share 85% of their five-word shingles or more."""
    return minhash.near_duplicates(_read(spark, source_dir, "documents"), percent=85)


def mine_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most closely."""
    return phrases.collocations(_read(spark, source_dir, "documents"))
