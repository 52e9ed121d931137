"""Text files as tables of raw lines, read in parallel and byte for byte."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.operators.joins import lookup_join


def read_lines(spark: SparkSession, path: str | list[str], header_lines: int = 0) -> DataFrame:
    """Lines as ``file_name, line_no, raw``, without the first ``header_lines`` of every file.

    Lines end with a line feed; ``raw`` keeps all other bytes, a carriage return included.
    A file is read in blocks, and only lines of its first block know their number: later
    ones have a NULL ``line_no``.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").cast("binary").alias("raw"),
        (F.col("_metadata.file_block_start") == 0).alias("_first_block"),
        # Consecutive within a block.
        F.monotonically_increasing_id().alias("_pos"),
    )
    # One row per file; no line is shuffled to find where its file starts.
    starts = lines.where("_first_block").groupBy("file_name").agg(F.min("_pos").alias("_start"))
    numbered = lookup_join(lines, starts, "file_name").select(
        "file_name", F.when(F.col("_first_block"), F.col("_pos") - F.col("_start") + 1).alias("line_no"), "raw"
    )
    return numbered.where(F.col("line_no").isNull() | (F.col("line_no") > header_lines))
