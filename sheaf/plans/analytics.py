"""The questions the star schema answers: trends, leading crops, correlations.

Values of different elements mean different things (hectares, yield,
tonnes), so every analysis selects one ``element_code`` and never adds
across elements.  Each one first reduces the fact to one row per year (or
per item and year), which is small, before any join or window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheaf.functions.stats import ols_two_regressors, pair_count, pearson, slope_and_level
from sheaf.operators.aggregates import (
    change_from_previous,
    competition_rank,
    top_k,
    top_k_per_group,
    totals,
)
from sheaf.operators.joins import lookup_join
from sheaf.plans.dimensions import item_names

PRODUCTION = 51


def _element(fact: DataFrame, element_code: int) -> DataFrame:
    return fact.where(F.col("element_code") == F.lit(element_code))


def production_trend(fact: DataFrame, element_code: int = PRODUCTION) -> DataFrame:
    """``year, total, change, pct_change`` for one element."""
    yearly = totals(_element(fact, element_code), ["year"])
    # One row per year: the unpartitioned window is small.
    return change_from_previous(yearly, "year").select("year", "total", "change", "pct_change")


def production_trend_by_area(crop: DataFrame, element_code: int = PRODUCTION) -> DataFrame:
    """``area_code, year, total, change, pct_change`` for every area (by code, not name)."""
    yearly = totals(_element(crop, element_code), ["area_code", "year"])
    trend = change_from_previous(yearly, "year", partition_by=["area_code"])
    return trend.select("area_code", "year", "total", "change", "pct_change")


def top_items(
    fact: DataFrame, item: DataFrame, element_code: int = PRODUCTION, k: int = 10
) -> DataFrame:
    """The ``k`` items with the largest total; ties go to the lower code."""
    per_item = totals(_element(fact, element_code), ["item_code"]).where(
        F.col("total").isNotNull()
    )
    best = top_k(per_item, k, [F.col("total").desc(), F.col("item_code").asc()])
    named = best.join(item_names(item), "item_code", "left")
    return named.select("rank", "item_code", "item_name", "total")


def top_items_by_area(crop: DataFrame, element_code: int = PRODUCTION, k: int = 5) -> DataFrame:
    """Per area, the ``k`` items with the largest total over all years."""
    per_item = totals(_element(crop, element_code), ["area_code", "item_code"]).where(
        F.col("total").isNotNull()
    )
    best = top_k_per_group(
        per_item, ["area_code"], k, [F.col("total").desc(), F.col("item_code").asc()]
    )
    return best.select("area_code", "rank", "item_code", "total")


def top_items_by_year(
    fact: DataFrame, item: DataFrame, element_code: int = PRODUCTION, k: int = 5
) -> DataFrame:
    """Each year's items ranked by total (ties share a rank) with their rank a year earlier."""
    per_year = totals(_element(fact, element_code), ["year", "item_code"])
    ranked = competition_rank(per_year, ["year"], "total")
    # The item's previous ranked year, if it is exactly the year before.
    by_item = Window.partitionBy("item_code").orderBy("year")
    with_previous = ranked.withColumn(
        "previous_rank",
        F.when(F.lag("year").over(by_item) == F.col("year") - 1, F.lag("rank").over(by_item)),
    )
    leaders = with_previous.where(F.col("rank") <= k)
    named = leaders.join(item_names(item), "item_code", "left")
    return named.select("year", "item_code", "item_name", "total", "rank", "previous_rank")


def _yearly_with_dimensions(
    fact: DataFrame, temperature: DataFrame, chem_index: DataFrame, element_code: int, by=()
) -> DataFrame:
    per_year = totals(_element(fact, element_code), [*by, "year"])
    temps = temperature.select("year", "average_temperature")
    index = chem_index.select("year", F.col("value").alias("index_value"))
    return lookup_join(lookup_join(per_year, temps, "year"), index, "year")


def production_correlation(
    fact: DataFrame,
    temperature: DataFrame,
    chem_index: DataFrame,
    element_code: int = PRODUCTION,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Pearson's r of yearly totals with temperature and with the index, overall or per ``by``.

    Each dimension meets the totals by itself, so a year that one of them holds
    twice does not count twice for the other.  ``n_*`` count years, not pairs.
    """
    per_year = totals(_element(fact, element_code), [*by, "year"])
    temps = temperature.select("year", "average_temperature")
    index = chem_index.select("year", F.col("value").alias("index_value"))
    joined = lookup_join(per_year, temps, "year").unionByName(
        lookup_join(per_year, index, "year"), allowMissingColumns=True
    )
    grouped = joined.groupBy(*by) if by else joined.groupBy()

    def years_with(column: str) -> Column:
        return F.count_distinct(F.when(F.col("total").isNotNull() & F.col(column).isNotNull(), F.col("year")))

    return grouped.agg(
        pearson("total", "average_temperature").alias("corr_temperature"),
        years_with("average_temperature").alias("n_temperature"),
        pearson("total", "index_value").alias("corr_index"),
        years_with("index_value").alias("n_index"),
    )


def production_climate_regression(
    fact: DataFrame, temperature: DataFrame, chem_index: DataFrame, element_code: int = PRODUCTION
) -> DataFrame:
    """OLS fit of yearly total on temperature and index: ``n_years, b0, b1, b2, r2``."""
    joined = _yearly_with_dimensions(fact, temperature, chem_index, element_code)
    complete = joined.where(
        F.col("total").isNotNull()
        & F.col("average_temperature").isNotNull()
        & F.col("index_value").isNotNull()
    )
    return complete.agg(*ols_two_regressors("total", "average_temperature", "index_value"))


def trend_slope_by_item(fact: DataFrame, element_code: int = PRODUCTION) -> DataFrame:
    """Per item, the least-squares slope of yearly totals on year and the level at its first year."""
    per_year = totals(_element(fact, element_code), ["item_code", "year"]).where(
        F.col("total").isNotNull()
    )
    return per_year.groupBy("item_code").agg(*slope_and_level("total", "year"))


def years_missing_dimensions(fact: DataFrame) -> DataFrame:
    """Per fact year: rows, and rows without a temperature or index key."""
    return fact.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("temperature_id").isNull()).cast("bigint").alias("n_no_temperature"),
        F.count_if(F.col("chem_production_id").isNull()).cast("bigint").alias("n_no_index"),
    )


def yearly_item_element_totals(fact: DataFrame) -> DataFrame:
    """Per ``(year, item_code, element_code)``: total, rows and NULL values."""
    return fact.groupBy("year", "item_code", "element_code").agg(
        F.sum("value").alias("total"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull()).cast("bigint").alias("n_null_values"),
    )


def chem_index_history_split(chem_index: DataFrame) -> DataFrame:
    """Mark each index year as forecast (after the last historical period) or historical."""
    return chem_index.select(
        "production_id",
        "year",
        "value",
        "last_historical_period",
        (F.col("year") > F.col("last_historical_period")).alias("is_forecast"),
    )


def denormalized_fact(
    fact: DataFrame,
    item: DataFrame,
    element: DataFrame,
    flag: DataFrame,
    temperature: DataFrame,
    chem_index: DataFrame,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """Fact rows in a year range with names, units, flag text, temperature and index value.

    Every dimension is replicated after a size check, so the fact is scanned
    once and never shuffled; a dimension with several rows for a key repeats
    the fact row.
    """
    rows = fact
    if first_year is not None:
        rows = rows.where(F.col("year") >= first_year)
    if last_year is not None:
        rows = rows.where(F.col("year") <= last_year)
    out = lookup_join(rows, item_names(item), "item_code")
    out = lookup_join(out, element.select("element_code", "element_name", "unit"), "element_code")
    out = lookup_join(out, flag.select("flag_code", "flag_description"), "flag_code")
    out = lookup_join(
        out, temperature.select("temperature_id", "average_temperature"), "temperature_id"
    )
    out = lookup_join(
        out,
        chem_index.select(
            F.col("production_id").alias("chem_production_id"), F.col("value").alias("index_value")
        ),
        "chem_production_id",
    )
    return out.select(
        "crop_production_id",
        "year",
        "item_code",
        "item_name",
        "element_code",
        "element_name",
        "unit",
        "value",
        "flag_code",
        "flag_description",
        "average_temperature",
        "index_value",
    )


def temperature_by_country_year(stage_temperature: DataFrame) -> DataFrame:
    """Per country (as staged) and year: mean temperature, summed uncertainty, month counts."""
    return stage_temperature.groupBy("country", F.year("dt").alias("year")).agg(
        F.avg("average_temperature").alias("mean_temperature"),
        F.sum("average_temperature_uncertainty").alias("sum_uncertainty"),
        F.count(F.lit(1)).alias("n_months"),
        F.count("average_temperature").alias("n_with_value"),
    )


def area_temperature_correlation(
    crop: DataFrame,
    stage_temperature: DataFrame,
    area_countries: DataFrame,
    element_code: int = PRODUCTION,
) -> DataFrame:
    """Per area, Pearson's r of its yearly production with its own country's yearly temperature.

    ``area_countries`` names each area's country as the temperatures spell it.  Every area
    is returned; without a country or common years, with NULL and 0.
    """
    produced = crop.where(F.col("element_code") == F.lit(element_code)).distinct()
    per_year = totals(produced, ["area_code", "year"])
    years = crop.select("area_code").distinct().join(per_year, "area_code", "left")
    temps = temperature_by_country_year(stage_temperature).select("country", "year", "mean_temperature")
    countries = area_countries.select(F.col("area_code").cast("int"), "country")
    return (
        years.join(countries, "area_code", "left")
        .join(temps, ["country", "year"], "left")
        .groupBy("area_code")
        .agg(
            pearson("total", "mean_temperature").alias("corr_temperature"),
            pair_count("total", "mean_temperature").cast("bigint").alias("n_years"),
        )
    )


AREA_HARVESTED, YIELD = 31, 41
# Yield units and the factor that turns tonnes per hectare into them.
YIELD_UNITS = {"hg/ha": 10000.0, "kg/ha": 1000.0, "t/ha": 1.0}


def yield_consistency(crop: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Observations whose reported yield disagrees with production over area harvested.

    Per ``(area_code, item_code, year)`` each of the three elements must have
    exactly one distinct non-NULL value (repeats that agree are fine;
    disagreeing revisions make the observation ambiguous and it is skipped),
    which is ``min == max``.  The implied yield is production (tonnes) over
    area (ha), in the reported yield's unit.  Rows whose relative difference
    exceeds ``tolerance`` are returned, and those with a yield but no production
    (``rel_diff`` NULL).  One aggregation with map-side
    combining; no distinct aggregate, so no row expansion.
    """
    rows = crop.where(F.col("element_code").isin(AREA_HARVESTED, YIELD, PRODUCTION))

    def lo_hi(code: int, col: str, name: str):
        picked = F.when(F.col("element_code") == code, F.col(col))
        return [F.min(picked).alias(f"{name}"), F.max(picked).alias(f"_{name}_hi")]

    per_obs = rows.groupBy("area_code", "item_code", "year").agg(
        *lo_hi(AREA_HARVESTED, "value", "area"),
        *lo_hi(YIELD, "value", "yield"),
        *lo_hi(PRODUCTION, "value", "production"),
        *lo_hi(YIELD, "unit", "yield_unit"),
    )
    factor = F.coalesce(
        *[F.when(F.col("yield_unit") == u, F.lit(f)) for u, f in YIELD_UNITS.items()]
    )
    implied = F.col("production") / F.col("area") * factor
    single = F.lit(True)
    for name in ("area", "yield", "production", "yield_unit"):
        single = single & (F.col(name) == F.col(f"_{name}_hi"))
    complete = per_obs.where(single & (F.col("area") > 0) & factor.isNotNull())
    checked = complete.select(
        "area_code", "item_code", "year",
        F.col("area").alias("area_harvested"), "production", "yield_unit",
        F.col("yield").alias("reported_yield"), implied.alias("implied_yield"),
    ).withColumn(
        "rel_diff",
        F.when(F.col("implied_yield") != 0,
               F.abs(F.col("reported_yield") - F.col("implied_yield")) / F.col("implied_yield")),
    )
    return checked.where(
        (F.col("rel_diff") > tolerance) | ((F.col("implied_yield") == 0) & (F.col("reported_yield") > 0))
    )


def flag_mix_by_year(fact: DataFrame, flag: DataFrame) -> DataFrame:
    """Per fact year and provenance flag: rows and their share of the year's rows.

    A NULL flag is an official figure.  The flag description is attached from
    the (replicated) flag dimension, one description per code.
    """
    per_flag = fact.groupBy("year", "flag_code").agg(F.count(F.lit(1)).alias("n_rows"))
    with_share = per_flag.withColumn(
        "share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("year"))
    )
    names = flag.where(F.col("flag_code").isNotNull()).groupBy("flag_code").agg(
        F.min("flag_description").alias("flag_description")
    )
    out = lookup_join(with_share, names, "flag_code")
    return out.select("year", "flag_code", "flag_description", "n_rows", "share")


def temperature_anomaly(
    stage_temperature: DataFrame,
    country: str = "Calvera",
    baseline: tuple[int, int] = (1961, 1990),
) -> DataFrame:
    """Per year: the country's mean temperature and its deviation from a baseline period.

    The yearly mean is over the months with a value; the baseline is the mean
    of the yearly means of the baseline years (inclusive) that have one.
    ``anomaly`` is NULL when the year or the baseline has no value.
    """
    rows = stage_temperature.where(F.col("country") == F.lit(country))
    yearly = rows.groupBy(F.year("dt").alias("year")).agg(
        F.avg("average_temperature").alias("mean_temperature"),
        F.count("average_temperature").alias("n_months"),
    )
    first, last = baseline
    in_baseline = F.col("year").between(first, last)
    # One row per calendar year: the unpartitioned window is small.
    normal = F.avg(F.when(in_baseline, F.col("mean_temperature"))).over(Window.partitionBy())
    return yearly.select(
        "year",
        "mean_temperature",
        (F.col("mean_temperature") - normal).alias("anomaly"),
        "n_months",
    )


def lagged_index_correlation(
    fact: DataFrame, chem_index: DataFrame, element_code: int = PRODUCTION, max_lag: int = 3
) -> DataFrame:
    """Pearson's r of yearly totals with the index value ``lag`` years earlier, for each lag.

    Both sides are one row per year; the index is repeated once per lag (a
    literal array exploded), shifted, and joined on the year.
    """
    per_year = totals(_element(fact, element_code), ["year"])
    lags = F.explode(F.array(*[F.lit(i) for i in range(max_lag + 1)]))
    shifted = chem_index.select(
        lags.alias("lag"), "year", F.col("value").alias("index_value")
    ).select("lag", (F.col("year") + F.col("lag")).alias("year"), "index_value")
    joined = lookup_join(per_year, shifted, "year")
    return joined.where(F.col("lag").isNotNull()).groupBy("lag").agg(
        pearson("total", "index_value").alias("corr_index"),
        pair_count("total", "index_value").cast("bigint").alias("n_years"),
    )
