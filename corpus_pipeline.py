"""A training corpus from raw documents: filter, de-duplicate, decontaminate, encode.

Each stage takes ``(spark, docs, source_dir)`` and works on all that the stage before kept.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm import decontaminate, jobs, lines, simhash, toxicity
from sheaf.session import materialize


#: Benchmark items of fewer words are too common in ordinary text to condemn a document.
LEAST_ITEM_WORDS = 5


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    model = jobs.fit_toxicity(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without runs of lines that an earlier document or line has already."""
    # Other columns must not clash with those that the operator adds.
    plain = docs.toDF(*(c if c in ("doc_id", "text") else f"kept_{c}" for c in docs.columns))
    cleaned = lines.remove_repeated_lines(plain).select(plain.columns).toDF(*docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows repeated with the same id and text are one document.  Rows without an id stay.
    """
    groups = simhash.near_duplicates(docs, width=3, distance=3)
    kept = docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")
    return kept.withColumn("__text", F.xxhash64("text")).dropDuplicates(["doc_id", "__text"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark.

    Texts are judged, not ids, so rows without an id, or that share one, each get their own answer.
    Items of fewer than ``LEAST_ITEM_WORDS`` words are left out.
    """
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    items = benchmark.where(F.size(decontaminate.words(F.col("text"))) >= LEAST_ITEM_WORDS)
    own = F.md5(F.col("text").cast("binary"))
    found = decontaminate.contamination(docs.select(own.alias("__text"), "text"), items, key="__text")
    hit = found.where("n_hit > 0").select("__text").distinct()
    return docs.withColumn("__text", own).join(hit, "__text", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token counts and digests of the documents, encoded with a public vocabulary."""
    return jobs.encode_documents(docs)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop repeated lines", drop_repeated_lines),
    ("drop near duplicates", drop_near_duplicates),
    ("drop contaminated documents", drop_contaminated),
    ("encode", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's rows are stored before the next one reads them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, source_dir), f"corpus-{number}")
    return docs
