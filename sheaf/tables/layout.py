"""Table layouts a Spark user chooses when writing: sorted, bucketed, replicated.

* Sorted (``write_sorted``): rows are range-partitioned and sorted by the
  sort key, so every file covers a narrow key range and Parquet min/max
  statistics let a range scan skip files and row groups.
* Clustered (``write_clustered``): rows are ordered along a space-filling curve over
  several columns, so a search by any one of them skips most files.
* Bucketed (``write_bucketed``): rows of one key sit in one bucket of a
  fixed count, so later grouping or joining on the key needs no exchange.
* Replicated: small dimensions are broadcast at join time
  (``sheaf.operators.joins.replicate``); nothing to store.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheaf.operators.aggregates import more_tasks


def write_sorted(
    df: DataFrame,
    path: str,
    sort_by: Sequence[str],
    *,
    split_by: Sequence[str] = (),
    mode: str = "overwrite",
    n_rows: int = 0,
) -> None:
    """Write Parquet files ordered by ``sort_by`` within and across files.

    ``split_by`` adds range-partitioning columns after the sort key, so one
    sort value holding a large share of rows is spread over several files
    instead of one task.  Where ``n_rows`` are too many for the usual number of tasks to sort
    in memory, there are more tasks.
    """
    ranged = df.repartitionByRange(*more_tasks(df, n_rows), *[F.col(c) for c in (*sort_by, *split_by)])
    ranged.sortWithinPartitions(*sort_by, *split_by).write.mode(mode).parquet(path)


#: Each clustered column is cut into so many ranges of about equally many rows, as a power of two.
_CURVE_BITS = 5


def write_clustered(df: DataFrame, path: str, columns: Sequence[str], rows_per_file: int = 1_000_000) -> None:
    """Write Parquet files that each cover a small part of the range of every one of ``columns``.

    The values of each numeric column are numbered by quantile, and the bits of these numbers are
    interleaved (Z-order).  There are 64 files at least, since a search by one column has to read
    about the root of their number.
    """
    ranges = 1 << _CURVE_BITS
    cuts = df.approxQuantile(list(columns), [i / ranges for i in range(1, ranges)], 0.005)
    curve = F.lit(0)
    for i, (column, own) in enumerate(zip(columns, cuts)):
        place = sum((F.coalesce(F.col(column) > cut, F.lit(False)).cast("int") for cut in own), F.lit(0))
        for bit in range(_CURVE_BITS):
            one = F.shiftright(place, bit).bitwiseAND(F.lit(1))
            curve = curve + F.shiftleft(one, bit * len(columns) + i)
    n_files = max(64, df.count() // rows_per_file)
    placed = df.withColumn("_curve", curve).repartitionByRange(n_files, "_curve", *columns)
    placed.drop("_curve").sortWithinPartitions(*columns).write.parquet(path)


def search_report(stored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For every value of each of the integer ``columns``, the rows that a search for it has to read.

    A search reads the files whose span from the least to the largest value includes the one
    sought (files of ``write_clustered`` are one row group each).  Returns ``searched_by``,
    ``search_value``, ``n_rows`` of the table, ``n_matching_rows`` and ``n_rows_read``.
    """
    one = [F.struct(F.lit(c).alias("searched_by"), F.col(c).alias("search_value")) for c in columns]
    rows = stored.select(F.col("_metadata.file_path").alias("file"), F.explode(F.array(*one)).alias("s")).select("file", "s.*")
    counts = rows.groupBy("file", "searched_by", "search_value").agg(F.count(F.lit(1)).alias("n"))
    files = counts.groupBy("file", "searched_by").agg(
        F.min("search_value").alias("low"), F.max("search_value").alias("high"), F.sum("n").alias("n")
    )
    values = counts.groupBy("searched_by", "search_value").agg(F.sum("n").alias("n_matching_rows"))
    # A running sum over the ends of all files' spans: they open before the values at their ends and close after.
    steps = (
        files.selectExpr("searched_by", "low AS at", "0 AS turn", "n AS step", "NULL AS n_matching_rows")
        .unionByName(files.selectExpr("searched_by", "high AS at", "2 AS turn", "-n AS step", "NULL AS n_matching_rows"))
        .unionByName(values.selectExpr("searched_by", "search_value AS at", "1 AS turn", "0L AS step", "n_matching_rows"))
    )
    # One row per file and value, not per stored row.
    order = Window.partitionBy("searched_by").orderBy("at", "turn")
    total = F.sum("n_matching_rows").over(Window.partitionBy("searched_by"))
    summed = steps.select("*", F.sum("step").over(order).alias("n_rows_read"), total.alias("n_rows"))
    return summed.where("turn = 1").select(
        "searched_by", F.col("at").alias("search_value"), "n_rows", "n_matching_rows", "n_rows_read"
    )


def bucket_count(n_rows: int, rows_each: int = 4_000_000, least: int = 16) -> int:
    """Buckets for a table of ``n_rows``, so that one bucket is a comfortable task at any size.

    Doubled in steps, so that tables of similar size can be joined without a shuffle.
    """
    buckets = least
    while buckets * rows_each < n_rows:
        buckets *= 2
    return buckets


def write_bucketed(
    df: DataFrame,
    table: str,
    path: str,
    bucket_by: str,
    n_buckets: int,
    sort_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Save ``df`` as catalog table ``table`` at ``path``, bucketed and sorted.

    A rebalance on the bucket column with the bucket count aligns tasks with
    buckets (the same hash), so each task writes few files; adaptive
    execution splits a bucket that holds a hot key over several tasks, so no
    task carries the whole key.
    """
    aligned = df.hint("rebalance", n_buckets, bucket_by)
    writer = aligned.write.mode(mode).format("parquet").option("path", path)
    writer = writer.bucketBy(n_buckets, bucket_by)
    if sort_by:
        writer = writer.sortBy(*sort_by)
    writer.saveAsTable(table)


def _row_groups(column: str):
    """A function that reads the footers of Parquet files: one row per row group."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file in batch["file"]:
                fs, path = FileSystem.from_uri(file.replace("s3a://", "s3://", 1))
                footer = pq.ParquetFile(path, filesystem=fs).metadata
                at = footer.schema.names.index(column)
                groups = [footer.row_group(i) for i in range(footer.num_row_groups)]
                spans = [g.column(at).statistics for g in groups]
                yield pd.DataFrame(
                    {
                        "file": file,
                        "n": [g.num_rows for g in groups],
                        "low": [s.min if s and s.has_min_max else None for s in spans],
                        "high": [s.max if s and s.has_min_max else None for s in spans],
                    }
                ).astype({"low": "Int64", "high": "Int64"})

    return read


def pruning_report(stored: DataFrame, column: str, first: int, last: int) -> DataFrame:
    """How much of a stored Parquet table a range of an integer ``column`` has to read.

    One row: the range, files and row groups and those whose span of values overlaps the
    range, all rows, rows in the row groups read, and rows that match.  Only footers are read
    for the spans, by the executors.
    """
    spark = stored.sparkSession
    files = spark.createDataFrame([(f,) for f in stored.inputFiles()], "file STRING")
    groups = files.repartition("file").mapInPandas(
        _row_groups(column), "file STRING, n BIGINT, low BIGINT, high BIGINT"
    )
    hit = (F.col("low") <= last) & (F.col("high") >= first)
    read = groups.agg(
        F.count_distinct("file").alias("n_files"),
        F.count_distinct(F.when(hit, F.col("file"))).alias("n_files_read"),
        F.count(F.lit(1)).alias("n_row_groups"),
        F.count_if(hit).alias("n_row_groups_read"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("n_rows_read"),
    )
    matching = stored.where(F.col(column).between(first, last)).agg(F.count(F.lit(1)).alias("n_matching_rows"))
    bounds = [F.lit(first).alias(f"first_{column}"), F.lit(last).alias(f"last_{column}")]
    return read.crossJoin(matching).select(*bounds, *read.columns, "n_matching_rows")
