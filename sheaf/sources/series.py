"""Energy-outlook series in JSON Lines: catalog, flattening and extraction.

Each line is one JSON object.  Series records carry metadata and ``data``, a
list of ``[period, value]`` pairs; category records have another shape and
are ignored.  Lines are parsed with an explicit schema (no inference pass),
and every pair element is read as text, so ``1.5``, ``"1.5"`` and ``null``
all arrive intact and are cast afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from sheaf.functions.text import number
from sheaf.functions.time import iso_to_utc
from sheaf.schema import STAGE_AGRI_CHEMICAL, struct

SERIES_RECORD_DDL = (
    "series_id STRING, name STRING, units STRING, f STRING, copyright STRING, source STRING, "
    "geography STRING, start STRING, end STRING, last_historical_period STRING, "
    "last_updated STRING, description STRING, category_id STRING"
)
_DATA_TYPE = "array<array<string>>"

# The chemical index series the fact joins by year.
DEFAULT_SERIES_NAME = "Agrochemical Output Index, Annual"


def record_schema() -> StructType:
    """The explicit JSON schema of one line (series and category fields)."""
    schema = struct(SERIES_RECORD_DDL)
    return schema.add(StructField("data", ArrayType(ArrayType(StringType())), True))


def parse_series_lines(
    lines: DataFrame, line_col: str = "line", field_map: Mapping[str, str] | None = None
) -> DataFrame:
    """One row per line: ``file_name, line_no`` and the record's fields (NULL when absent).

    ``field_map`` renames source JSON fields to the record names above, for
    files that spell them differently.
    """
    schema = record_schema()
    if field_map:
        inverse = {target: source for source, target in field_map.items()}
        schema = StructType(
            [StructField(inverse.get(f.name, f.name), f.dataType, True) for f in schema.fields]
        )
    parsed = lines.select("file_name", "line_no", F.from_json(F.col(line_col), schema).alias("r"))
    columns = [
        F.col(f"r.`{f.name}`").alias(field_map.get(f.name, f.name) if field_map else f.name)
        for f in schema.fields
    ]
    return parsed.select("file_name", "line_no", *columns)


def read_series_files(spark, path: str | list[str]) -> DataFrame:
    """JSON Lines files read with the explicit record schema; one row per record.

    ``file_name`` is the file's path and ``line_no`` is NULL (files split
    across tasks carry no line numbers).  Malformed lines give a row of NULL
    fields, like the line-table parser.
    """
    records = spark.read.schema(record_schema()).option("mode", "PERMISSIVE").json(path)
    fields = [f.name for f in record_schema().fields]
    return records.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        *[F.col(f"`{name}`") for name in fields],
    )


def series_catalog(records: DataFrame) -> DataFrame:
    """One row per series record with its metadata, point counts and period range."""
    data = F.coalesce(F.col("data"), F.array().cast(_DATA_TYPE))
    periods = F.transform(data, lambda p: F.get(p, 0))
    return records.where(F.col("series_id").isNotNull()).select(
        "file_name",
        "line_no",
        "series_id",
        "name",
        "units",
        "f",
        "geography",
        F.col("last_historical_period").try_cast("int").alias("last_historical_period"),
        F.size(data).cast("int").alias("n_points"),
        F.size(F.filter(data, lambda p: F.get(p, 1).isNull())).cast("int").alias("n_null_points"),
        F.array_min(periods).alias("first_period"),
        F.array_max(periods).alias("last_period"),
    )


def flatten_series(records: DataFrame) -> DataFrame:
    """One row per ``[period, value]`` pair of every series record (empty data: no row)."""
    pairs = records.where(F.col("series_id").isNotNull()).select(
        "series_id", "f", F.explode("data").alias("pair")
    )
    return pairs.select(
        "series_id",
        "f",
        F.get("pair", 0).alias("period"),
        number(F.get("pair", 1), "double").alias("value"),
    )


def extract_series(records: DataFrame, name: str = DEFAULT_SERIES_NAME) -> DataFrame:
    """The chemical-index staging rows of the series called exactly ``name``.

    One row per pair, repeats kept.  ``year`` is the period as an integer; a
    period that is not one, or a value that is not a number, fails the job.  ``last_updated`` is the UTC instant.
    """
    chosen = records.where(F.col("series_id").isNotNull() & (F.col("name") == F.lit(name)))
    points = chosen.select("*", F.explode("data").alias("pair"))
    period = F.get("pair", 0)
    year = period.try_cast("int")
    message = F.concat(F.lit("period is not a year: "), F.coalesce(period, F.lit("NULL")))
    checked_year = F.when(year.isNull(), F.raise_error(message)).otherwise(year)
    text = F.get("pair", 1)
    value = number(text, "double")
    not_a_number = F.concat(F.lit("value is not a number: "), text)
    checked_value = F.when(text.isNotNull() & value.isNull(), F.raise_error(not_a_number)).otherwise(value)
    out = points.select(
        "series_id",
        "name",
        "units",
        "f",
        "copyright",
        "source",
        "geography",
        F.col("start").try_cast("int").alias("start"),
        F.col("end").try_cast("int").alias("end"),
        F.col("last_historical_period").try_cast("int").alias("last_historical_period"),
        iso_to_utc("last_updated").alias("last_updated"),
        checked_year.cast("int").alias("year"),
        checked_value.alias("value"),
    )
    return out.select(*STAGE_AGRI_CHEMICAL.columns)


def last_updated_times(records: DataFrame) -> DataFrame:
    """Every record with ``last_updated``: the text as written and the UTC instant."""
    return records.where(F.col("last_updated").isNotNull()).select(
        "file_name",
        "line_no",
        F.col("last_updated").alias("last_updated_text"),
        iso_to_utc("last_updated").alias("last_updated"),
    )
