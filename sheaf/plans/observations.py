"""One settled figure per crop observation, and what moved production over the years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OBSERVATION = ("area_code", "item_code", "element_code", "year")
REVISED = "Revised figure"


def settle_observations(crop: DataFrame) -> DataFrame:
    """One row per area, item, element and year, so that repeats and revisions aren't added up twice.

    Rows without a value are set aside.  Where some of the others are revised figures, only those
    count, else all do.  If the counting rows agree on value and unit, ``state`` is ``revised`` or
    ``reported``; if not, it is ``conflict``, and ``missing`` where no row counts; ``value`` and
    ``unit`` are then NULL.  ``n_rows`` counts all rows of the observation.
    """
    figure = F.when(F.col("value").isNotNull(), F.struct("value", "unit"))
    revised = F.when(F.col("note") == REVISED, figure)
    # The least and the greatest figure tell whether all agree, and combine before the shuffle.
    found = crop.groupBy(*OBSERVATION).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.struct(F.min(figure).alias("low"), F.max(figure).alias("high")).alias("any"),
        F.struct(F.min(revised).alias("low"), F.max(revised).alias("high")).alias("revised"),
    )
    is_revised = F.col("revised.low").isNotNull()
    chosen = found.withColumn("f", F.when(is_revised, F.col("revised")).otherwise(F.col("any")))
    agreed = F.col("f.low") == F.col("f.high")
    return chosen.select(
        *OBSERVATION,
        F.when(agreed, F.col("f.low.value")).alias("value"),
        F.when(agreed, F.col("f.low.unit")).alias("unit"),
        F.when(F.col("f.low").isNull(), "missing").when(~agreed, "conflict")
        .when(is_revised, "revised").otherwise("reported").alias("state"),
        "n_rows",
    )


def production_change(settled: DataFrame, production: int = 51, harvested: int = 31) -> DataFrame:
    """Each area's and item's change in production, split into the parts of harvested area and of yield.

    Years count that have a production and a harvested area above 0; an item needs two of them.
    Every such year is compared with the one before: the difference in area times the mean yield is
    the area's part, the difference in yield times the mean area the yield's.  Both sums add up to ``change``.
    """
    # Dealt out by area and item once; the steps below all keep to that.
    rows = settled.where(F.col("element_code").isin(production, harvested)).repartition("area_code", "item_code")
    yearly = rows.groupBy("area_code", "item_code", "year").agg(
        F.max(F.when(F.col("element_code") == production, F.col("value"))).alias("p"),
        F.max(F.when(F.col("element_code") == harvested, F.col("value"))).alias("a"),
    )
    yearly = yearly.where("p IS NOT NULL AND a > 0").withColumn("y", F.col("p") / F.col("a"))
    before = Window.partitionBy("area_code", "item_code").orderBy("year")
    steps = yearly.withColumn("a0", F.lag("a").over(before)).withColumn("y0", F.lag("y").over(before))
    return (
        steps.groupBy("area_code", "item_code")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count(F.lit(1)).alias("n_years"),
            (F.max_by("p", "year") - F.min_by("p", "year")).alias("change"),
            F.sum((F.col("a") - F.col("a0")) * (F.col("y") + F.col("y0")) / 2).alias("area_effect"),
            F.sum((F.col("y") - F.col("y0")) * (F.col("a") + F.col("a0")) / 2).alias("yield_effect"),
        )
        .where("n_years >= 2")
    )
