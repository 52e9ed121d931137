"""Readers for the raw inputs: CSV lines, CSV files and JSON Lines series.

``read_raw`` opens one raw input of a source folder.  The folder holds one
Parquet dataset per input: ``crop_observations`` (typed rows),
``temperature_csv``, ``flag_csv`` and ``flag_updates_csv`` (raw CSV lines with their file
name and line number), ``series_lines`` (JSON Lines text) and ``area_countries`` (the country
whose temperatures apply to a crop area).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_INPUTS = (
    "crop_observations", "temperature_csv", "flag_csv", "flag_updates_csv", "series_lines", "area_countries",
)


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Open the raw input ``name`` of ``source_dir``."""
    if name not in RAW_INPUTS:
        raise ValueError(f"unknown raw input {name!r}; expected one of {RAW_INPUTS}")
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
