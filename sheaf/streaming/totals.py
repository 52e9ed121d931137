"""Running per-area yearly production totals over a stream of crop rows.

An exact repeat of a row already seen must add nothing however late it arrives, so rows seen are kept
in a table by year, as 128-bit fingerprints (two different rows share one with probability about
n^2 / 2^129).  The stream itself has no state: a batch is compared with the rows of its own
years only, and adds one row per area and year that it changed.

Both tables have a folder per batch, which is replaced if the batch is replayed after a failure
or restart.  ``read_yearly_totals`` adds the changes up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheaf.session import path_exists

_SEEN = "_fp1 long, _fp2 long, batch_id long, year int"
#: Files, at most, that a batch adds to the rows seen of one year.
_FILES_PER_YEAR = 4


def with_fingerprint(df: DataFrame) -> DataFrame:
    """Add ``_fp1, _fp2``: two independent 64-bit hashes of every column and its NULL flag.

    The NULL flags keep ``(NULL, 1)`` and ``(1, NULL)`` apart; Spark's hashes
    skip NULL inputs.
    """
    parts = []
    for c in df.columns:
        parts += [F.col(c), F.col(c).isNull()]
    return df.withColumns(
        {"_fp1": F.xxhash64(*parts), "_fp2": F.xxhash64(F.lit("second seed"), *parts)}
    )


def _add_batch(rows: DataFrame, batch_id: int, sink: str) -> None:
    """Store the rows of a batch that no earlier batch had, and what they add to the totals."""
    spark = rows.sparkSession
    # Without the text columns a task needs little memory to find repeats, and no sort.
    marked = with_fingerprint(rows).select("_fp1", "_fp2", "area_code", "year", "value")
    fresh = marked.dropDuplicates(["_fp1", "_fp2"]).persist()
    try:
        # Bounded by the calendar.
        years = [r["year"] for r in fresh.select("year").distinct().collect()]
        if not years:
            return
        new = fresh
        if path_exists(spark, f"{sink}/seen"):
            own_years = F.col("year").isin([y for y in years if y is not None]) | F.col("year").isNull()
            seen = spark.read.schema(_SEEN).parquet(f"{sink}/seen").where((F.col("batch_id") < batch_id) & own_years)
            new = fresh.join(seen.select("_fp1", "_fp2"), ["_fp1", "_fp2"], "left_anti")
        changes = new.groupBy("area_code", "year").agg(F.sum("value").alias("added"))
        changes.write.mode("overwrite").parquet(f"{sink}/changes/batch_id={batch_id}")
        # Else every task would write a file for every year.
        marks = new.select("_fp1", "_fp2", "year").repartition("year", F.pmod("_fp1", F.lit(_FILES_PER_YEAR)))
        marks.write.mode("overwrite").partitionBy("year").parquet(f"{sink}/seen/batch_id={batch_id}")
    finally:
        fresh.unpersist()


def yearly_totals_stream(
    rows: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    element_code: int = 51,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the query over streaming ``rows`` (crop staging columns)."""
    sink = sink_dir.rstrip("/")
    writer = (
        rows.where(F.col("element_code") == F.lit(element_code))
        .writeStream.foreachBatch(lambda batch, batch_id: _add_batch(batch, batch_id, sink))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_yearly_totals(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Current ``area_code, year, total`` of all distinct rows seen."""
    changes = spark.read.parquet(f"{sink_dir.rstrip('/')}/changes")
    return changes.groupBy("area_code", "year").agg(F.sum("added").alias("total"))
