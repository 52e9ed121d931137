"""Bulk loading of delimited files, by position, into typed tables.

``read_csv_files`` is the Spark form of a warehouse ``COPY``: an explicit
schema binds fields by position, the header lines of every file are skipped,
dates and timestamps use Spark patterns, empty fields are NULL and a
malformed record fails the job.  In UTF-8 files, every byte that is not part of
a valid sequence becomes ``?``.  Large files are split over many tasks, also those with line
breaks in quoted fields (``multi_line``), whose records ``csv_records`` finds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from sheaf.functions.text import drop_trailing_cr, number, utf8_text
from sheaf.functions.time import iso_to_utc
from sheaf.sources.csv_records import read_records
from sheaf.sources.text_files import read_lines

#: Reads each byte as one character, so that the bytes of a field can be had back.
_BYTES = "ISO-8859-1"
#: Files with quoted line breaks are split over several tasks from this size on.
SPLIT_BYTES = 256 << 20

#: How many folders of a partitioned write each task may fill at once.
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def read_csv_files(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    *,
    sep: str = ",",
    header_lines: int = 1,
    date_format: str = "yyyy-MM-dd",
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
    multi_line: bool = False,
    encoding: str = "UTF-8",
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read CSV files with ``schema`` by position, failing on a malformed record.

    Numbers are plain decimal ones: forms such as ``12.5d``, ``0x1p3`` or ``NaN`` fail too.

    With ``header_lines`` above one, each line is one record (no quoted line breaks).
    With ``timestamp_format="auto"``, timestamp columns are read as text and
    parsed from any ISO 8601 form into UTC (text without an offset is UTC).
    """
    if timestamp_format == "auto":
        return _read_auto_timestamps(
            spark, path, schema, sep=sep, header_lines=header_lines, date_format=date_format,
            multi_line=multi_line, encoding=encoding, split_bytes=split_bytes,
        )
    options = {
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "mode": "FAILFAST",
        "dateFormat": date_format,
        "timestampFormat": timestamp_format,
        "timestampNTZFormat": timestamp_format,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    utf8 = encoding.upper() in ("UTF-8", "UTF8")
    # Spark itself would also take Java's forms of a number.
    as_read = StructType([StructField(f.name, StringType()) if f.dataType == DoubleType() else f for f in schema])
    if header_lines > 1:
        if multi_line:
            raise ValueError("files with several header lines hold one record per line")
        raw = read_lines(spark, path, header_lines)
        rows = _parsed(raw, as_read, _BYTES if utf8 else encoding, options)
    elif multi_line and _has_large_files(spark, path, split_bytes):
        raw = read_records(spark, path, header=header_lines == 1)
        rows = _parsed(raw, as_read, _BYTES if utf8 else encoding, {**options, "multiLine": True})
    else:
        reader = spark.read.schema(as_read).options(header=header_lines == 1, multiLine=multi_line, **options)
        rows = reader.option("encoding", _BYTES if utf8 else encoding).csv(path)
    return rows.select(*[_converted(f, utf8).alias(f.name) for f in schema])


def _has_large_files(spark: SparkSession, path: str | list[str], size: int) -> bool:
    files = spark.read.format("binaryFile").load(path)
    return not files.where(F.col("length") > size).select("length").isEmpty()


def _parsed(raw: DataFrame, schema: StructType, encoding: str, options: dict) -> DataFrame:
    """Fields of records given as ``raw`` bytes."""
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    text = drop_trailing_cr(F.decode("raw", encoding))
    return raw.select(F.from_csv(text, ddl, options).alias("r")).select("r.*")


def _converted(field: StructField, utf8: bool) -> Column:
    """A field as its final type; text that was read byte by byte is decoded, with ``?`` for invalid bytes."""
    text = F.col(f"`{field.name}`")
    if field.dataType == DoubleType():
        value = number(text, "double")
        message = F.concat(F.lit(f"{field.name} is not a number: "), text)
        return F.when(text.isNotNull() & value.isNull(), F.raise_error(message)).otherwise(value)
    return utf8_text(F.encode(text, _BYTES)) if utf8 and field.dataType == StringType() else text


def _read_auto_timestamps(spark: SparkSession, path, schema: StructType, **options) -> DataFrame:
    timestamp_types = ("timestamp", "timestamp_ntz")
    as_text = StructType(
        [
            StructField(f.name, StringType(), True) if f.dataType.typeName() in timestamp_types else f
            for f in schema.fields
        ]
    )
    rows = read_csv_files(spark, path, as_text, timestamp_format="yyyy-MM-dd HH:mm:ss", **options)
    return rows.select(
        *[
            iso_to_utc(f.name).cast(f.dataType).alias(f.name)
            if f.dataType.typeName() in timestamp_types
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def write_csv(
    df: DataFrame,
    path: str,
    *,
    sep: str = ",",
    mode: str = "overwrite",
    partition_by=(),
    encoding: str = "UTF-8",
    max_rows: int = 1_000_000,
    compression: str | None = None,
) -> None:
    """Write CSV files with one header line, quoting with doubled quotes, NULL as empty.

    Text is written byte for byte (no trimming); nested columns are written as
    JSON text; timestamps as ``yyyy-MM-dd HH:mm:ss``.  ``partition_by`` writes
    one sub-folder per value (the column itself is not written to the files).
    Each partition of ``df`` is written as files of at most ``max_rows`` rows, so
    the tasks that read them back grow with the data.  A character that
    ``encoding`` lacks is written as ``?``.  With ``compression`` (``gzip``, say) the files take
    about a tenth of the space; ``read_csv_files`` reads them alike, each in one task.
    """
    flat = df.select(
        *[
            F.to_json(F.col(f.name)).alias(f.name)
            if f.dataType.typeName() in ("array", "map", "struct")
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
    writer = flat.write.partitionBy(*partition_by) if partition_by else flat.write
    writer = (
        writer.mode(mode)
        .options(
            header=True,
            sep=sep,
            encoding=encoding,
            maxRecordsPerFile=max_rows,
            quote='"',
            escape='"',
            nullValue="",
            **({"compression": compression} if compression else {}),
            dateFormat="yyyy-MM-dd",
            timestampFormat="yyyy-MM-dd HH:mm:ss",
            timestampNTZFormat="yyyy-MM-dd HH:mm:ss",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    )
    conf = df.sparkSession.conf
    before = conf.get(_OPEN_FILES)
    # Else every task would sort its rows by folder first, and hold them all for that.
    conf.set(_OPEN_FILES, str(max(int(before), 32)))
    try:
        writer.csv(path)
    finally:
        conf.set(_OPEN_FILES, before)
