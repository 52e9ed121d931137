"""Dimension builders of the star schema.

Parameters default to the spellings of this deployment's sources: the
temperature files name the target country ``Calvera``; other deployments
pass their own country, area and series names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.functions.time import on_or_after
from sheaf.operators.keys import with_ordered_ids
from sheaf.schema import AGRI_CHEM_PROD_INDEX, ELEMENT, FLAG, ITEM, TEMPERATURE

DEFAULT_COUNTRY = "Calvera"
DEFAULT_AFTER_YEAR = 1960


def temperature_dim(
    stage_temperature: DataFrame,
    country: str = DEFAULT_COUNTRY,
    after_year: int = DEFAULT_AFTER_YEAR,
) -> DataFrame:
    """One row per year after ``after_year`` for ``country`` (exact match).

    ``average_temperature`` is the mean of the months present,
    ``average_temperature_uncertainty`` their sum; ``temperature_id`` numbers
    the years in order.  The country filter and the date range reach the
    scan of a stored staging table.
    """
    rows = stage_temperature.where(
        (F.col("country") == F.lit(country)) & on_or_after("dt", after_year + 1)
    )
    yearly = rows.groupBy(F.year("dt").alias("year")).agg(
        F.avg("average_temperature").alias("average_temperature"),
        F.sum("average_temperature_uncertainty").alias("average_temperature_uncertainty"),
    )
    # One row per calendar year: small by construction.
    keyed = with_ordered_ids(yearly, "temperature_id", ["year"], small=True)
    return keyed.select(*TEMPERATURE.columns)


def chem_index_dim(stage_chemical: DataFrame) -> DataFrame:
    """Distinct index points (NULLs equal), forecast years kept, numbered by year then value."""
    points = stage_chemical.select(
        "units", "year", "value", "last_historical_period", "last_updated"
    ).distinct()
    # Distinct points of one series: bounded by that series' length.
    keyed = with_ordered_ids(
        points,
        "production_id",
        ["year", "value", "units", "last_historical_period", "last_updated"],
        small=True,
    )
    return keyed.select(*AGRI_CHEM_PROD_INDEX.columns)


def item_dim(crop: DataFrame) -> DataFrame:
    """Distinct ``(item_code, item_name)`` over every area; a code with two names gives two rows."""
    return crop.select("item_code", F.col("item").alias("item_name")).distinct().select(
        *ITEM.columns
    )


def element_dim(crop: DataFrame) -> DataFrame:
    """Distinct ``(element_code, element_name)`` with the unit when exactly one non-NULL unit occurs."""
    # Few rows are distinct.  To find the largest text among all crop rows, Spark would sort them.
    units = crop.select("element_code", F.col("element").alias("element_name"), "unit").distinct()
    grouped = units.groupBy("element_code", "element_name").agg(F.count("unit").alias("_n"), F.max("unit").alias("_unit"))
    return grouped.select(
        "element_code", "element_name", F.when(F.col("_n") == 1, F.col("_unit")).alias("unit")
    ).select(*ELEMENT.columns)


def flag_dim(stage_flags: DataFrame) -> DataFrame:
    """Distinct flag definitions (NULLs equal; codes are case-sensitive)."""
    return stage_flags.select(*FLAG.columns).distinct()


def item_names(item: DataFrame) -> DataFrame:
    """One name per item code: the smallest by code point."""
    return item.groupBy("item_code").agg(F.min("item_name").alias("item_name"))
