"""Staging: the four raw sources as typed tables.

* temperature — monthly land temperature CSV lines (``temperature_csv``)
* flags — flag definitions CSV lines (``flag_csv``)
* crop production — header-first CSV files, bulk-loaded by position
* chemical index — one named series of the JSON Lines bulk file

Each function returns a lazy DataFrame; the strict loads fail the job on the
first malformed line when it runs (normally at the staging write).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.schema import STAGE_CROP_PRODUCTION
from sheaf.sources.csv_files import read_csv_files
from sheaf.sources.csv_lines import FLAG_FIELDS, TEMPERATURE_FIELDS, load_lines
from sheaf.sources.series import DEFAULT_SERIES_NAME, extract_series, parse_series_lines


def stage_temperature(temperature_lines: DataFrame, skip_lines: int = 1) -> DataFrame:
    """Typed ``dt, average_temperature, average_temperature_uncertainty, country`` rows."""
    return load_lines(temperature_lines, TEMPERATURE_FIELDS, skip_lines=skip_lines)


def stage_flags(flag_lines: DataFrame, skip_lines: int = 1) -> DataFrame:
    """Typed ``flag_code, flag_description`` rows; an empty code is NULL."""
    return load_lines(flag_lines, FLAG_FIELDS, skip_lines=skip_lines)


def stage_crop_files(spark: SparkSession, path: str, header_lines: int = 1) -> DataFrame:
    """Crop production CSV files, whose notes may hold line breaks, bound by position to the crop staging schema."""
    return read_csv_files(
        spark, path, STAGE_CROP_PRODUCTION.schema, header_lines=header_lines, multi_line=header_lines == 1
    )


def stage_chemical(series_lines: DataFrame, name: str = DEFAULT_SERIES_NAME) -> DataFrame:
    """The named series flattened to the 13 chemical-index staging columns.

    Fails on a line that is not a JSON object; objects of other shapes are ignored.
    """
    line = F.col("line")
    malformed = line.isNotNull() & F.json_object_keys(line).isNull()
    message = F.concat(F.lit("malformed JSON line in "), F.coalesce("file_name", F.lit("?")))
    checked = series_lines.withColumn("line", F.when(malformed, F.raise_error(message)).otherwise(line))
    return extract_series(parse_series_lines(checked), name)
