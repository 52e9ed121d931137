"""Exact de-duplication against a persistent digest index.

The index is a catalog table of text digests, bucketed and sorted by digest.  A new
batch is reduced to one row per digest, anti-joined with the index bucket by bucket
(a sort-merge join that never shuffles the index), and what is new is appended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm.text import lower_ascii
from sheaf.session import materialize, scratch_path
from sheaf.tables.layout import bucket_count


class DigestIndex:
    """Digests of all texts seen so far, each with the id of the row that was kept for it.

    ``buckets`` fixes the index's layout when its table is first written; by default it follows
    the size of the first batch.  Where that is a small part of what will come, size it so that
    one bucket of the full index (about 60 bytes a text) is a comfortable task.  An index that
    exists keeps its folder and its buckets.
    """

    def __init__(self, spark: SparkSession, table: str, path: str | None = None, buckets: int | None = None):
        self.spark, self.table, self.buckets = spark, table, buckets
        self.path = path or scratch_path(spark, "digest-index")

    def _stored_buckets(self) -> int:
        facts = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table}")
        return int(facts.where("col_name = 'Num Buckets'").first()["data_type"])

    def _append(self, fresh: DataFrame) -> None:
        writer = fresh.repartition(self.buckets, "digest").write.format("parquet").mode("append")
        if not self.spark.catalog.tableExists(self.table):
            writer = writer.option("path", self.path)
        writer.bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table)

    def add(self, rows: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """De-duplicate ``rows`` against the index and themselves, and remember their texts.

        Texts are equal when identical after lower-casing A-Z; NULL counts as empty.
        A text already in the index keeps the row kept then; otherwise the row with the
        largest key stays (a NULL key only among NULL keys).  Returns one row per input
        row, dropped ones too: the key, ``keep_id``, ``group_size`` (rows of this batch
        with that text), ``kept`` and ``text_sha256``.  Rows repeated with the same key
        are all marked kept.  An empty batch returns no rows.
        """
        digests = materialize(
            rows.select(F.col(key).alias("id"), F.unhex(_sha256(F.col(text))).alias("digest")),
            "digests",
        )
        groups = digests.groupBy("digest").agg(
            F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
        )
        if not self.spark.catalog.tableExists(self.table):
            self.buckets = self.buckets or bucket_count(digests.count(), least=32)
            # With an empty table to join, the first batch takes the same way as all later ones.
            self._append(groups.select("digest", "keep_id").limit(0))
        self.buckets = self._stored_buckets()
        known = self.spark.table(self.table)
        fresh = groups.join(known.hint("merge"), "digest", "left_anti")
        groups = groups.join(
            known.select("digest", F.col("keep_id").alias("known_id"), F.lit(True).alias("known")),
            "digest",
            "left",
        ).select(
            "digest",
            F.when(F.col("known"), F.col("known_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            "group_size",
            F.coalesce("known", F.lit(False)).alias("known"),
        )
        # Stored before the index grows, so that a retried task still sees the index as it
        # was; the later join then shuffles both sides, and Spark can split a hot digest.
        groups = materialize(groups, "digest-groups")
        self._append(fresh.select("digest", "keep_id"))
        return digests.join(groups, "digest").select(
            F.col("id").alias(key),
            "keep_id",
            "group_size",
            (~F.col("known") & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )


def _sha256(text: Column) -> Column:
    return F.sha2(lower_ascii(text), 256)
