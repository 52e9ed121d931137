"""Benchmark decontamination with built-in expressions only.

The benchmark's normalised word windows form a small hash set that is copied to every
executor.  Each document's words are scanned once; a window whose hash is in the set is
verified word by word in the same step, so only true hits leave the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.llm.text import lower_ascii
from sheaf.session import materialize

#: The benchmark's windows are copied to executors up to this size; beyond it they are shuffled.
BROADCAST_BYTES = 256 << 20


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lowered; none for NULL."""
    parts = F.split(lower_ascii(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(parts, "")


def item_windows(items: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """Distinct windows of ``width`` words of each item, or all its words if fewer."""
    cut = items.select(F.col(key).cast("string").alias("item"), words(F.col(text)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    return (
        cut.where(F.size("words") > 0)
        .select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, width))).alias("gram"))
        .distinct()
        .select("item", "gram", F.xxhash64("gram").alias("hash"))
    )


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    width: int = 10,
) -> DataFrame:
    """Words of each document that lie inside any occurrence of a benchmark window.

    A window is ``width`` consecutive words of an item; an item of fewer words, but not none,
    is one window.  Returns one row per document: the key, ``n_words``, ``n_hit`` and ``items``
    (keys of the items found, as sorted strings).  NULL and empty texts have no words; rows
    repeated with the same key and text have the same result; items with a NULL key count as
    hits but are not listed.
    """
    grams = materialize(item_windows(benchmark, item_key, item_text, width), "benchmark-windows")
    # At most ``width`` different sizes, whatever the size of the benchmark.
    facts = grams.agg(
        F.collect_set(F.size("gram")), F.sum(F.octet_length(F.array_join("gram", " ")) + 64)
    ).first()
    if (facts[1] or 0) <= BROADCAST_BYTES:
        grams = F.broadcast(grams)

    ids = docs.select(
        F.col(key).alias("id"), F.xxhash64(F.col(text)).alias("print"), F.col(text).alias("text")
    )
    cut = ids.select("id", "print", words(F.col("text")).alias("words"))
    # The outer form keeps Spark from cutting every text a second time to filter out empty ones.
    at = cut.select("id", "print", "words", F.posexplode_outer("words").alias("pos", "word"))
    hits = None
    for size in sorted(facts[0]):
        window = F.slice("words", F.col("pos") + 1, size)
        found = (
            at.where(F.col("pos") + size <= F.size("words"))
            .withColumn("hash", F.xxhash64(window))
            .join(grams.where(F.size("gram") == size).withColumnRenamed("hash", "known"),
                  (F.col("hash") == F.col("known")) & (window == F.col("gram")))
            .select("id", "print", "item", F.col("pos"), (F.col("pos") + size - 1).alias("last"))
        )
        hits = found if hits is None else hits.unionByName(found)
    counted = ids.select("id", "print", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    if hits is None:
        return counted.select(
            F.col("id").alias(key), "n_words", F.lit(0).cast("long").alias("n_hit"),
            F.array().cast("array<string>").alias("items"),
        )
    covered = F.flatten(F.collect_set(F.sequence("pos", "last")))
    totals = hits.groupBy("id", "print").agg(
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.sort_array(F.collect_set("item")).alias("items"),
    )
    same_row = F.col("d.id").eqNullSafe(F.col("t.id")) & (F.col("d.print") == F.col("t.print"))
    return counted.alias("d").join(totals.alias("t"), same_row, "left").select(
        F.col("d.id").alias(key),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
