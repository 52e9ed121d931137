"""Continuous staging of files as they arrive.

All streams use the file source (each new file read once, progress kept in
the checkpoint) and the Parquet file sink, whose commit log makes every
batch land exactly once: a stopped query restarted from the same checkpoint
neither skips nor repeats a file, and readers of the target folder see only
committed batches.  The parsing is the batch staging code, unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sheaf.plans.staging import stage_flags, stage_temperature
from sheaf.schema import RAW_LINES, STAGE_CROP_PRODUCTION


def _start(stream: DataFrame, target_dir: str, checkpoint_dir: str, available_now: bool):
    writer = (
        stream.writeStream.format("parquet")
        .option("path", target_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def crop_file_stream(spark: SparkSession, incoming_dir: str, max_files_per_trigger: int | None = None):
    """Crop production CSV files (header first, quoted fields) as a typed stream."""
    reader = spark.readStream.schema(STAGE_CROP_PRODUCTION.schema).options(
        header=True, sep=",", quote='"', escape='"', multiLine=True, mode="FAILFAST",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(incoming_dir)


def stage_crop_stream(
    spark: SparkSession,
    incoming_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every new crop CSV file under ``incoming_dir`` to the staging folder."""
    stream = crop_file_stream(spark, incoming_dir, max_files_per_trigger)
    return _start(stream, target_dir, checkpoint_dir, available_now)


def _line_stream(spark: SparkSession, incoming_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(RAW_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(incoming_dir)


def stage_temperature_stream(
    spark: SparkSession,
    incoming_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stage temperature line files (``file_name, line_no, raw`` Parquet) as they arrive.

    Each line is parsed as the batch load does; a malformed line stops the
    query, and the batch holding it is not committed.
    """
    stream = stage_temperature(_line_stream(spark, incoming_dir, max_files_per_trigger))
    return _start(stream, target_dir, checkpoint_dir, available_now)


def stage_flag_stream(
    spark: SparkSession,
    incoming_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stage flag definition line files as they arrive, in the way of ``stage_temperature_stream``.

    A late file's rows are added to those staged before; a code's old and new descriptions both stay.
    """
    stream = stage_flags(_line_stream(spark, incoming_dir, max_files_per_trigger))
    return _start(stream, target_dir, checkpoint_dir, available_now)
