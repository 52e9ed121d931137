"""Profiling operators that find dirty data: NULLs, spelling variants, repeats.

All of them pre-aggregate before any shuffle (``groupBy`` with map-side
partial aggregation), so a key or row that is a large share of the data
reaches the reducers as one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name, n_rows, n_null`` (empty strings are not NULL)."""
    counts = df.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("n").alias("n_rows"),
                F.col(f"_n{i}").cast("bigint").alias("n_null"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return counts.select(F.inline(rows))


def text_variants(
    df: DataFrame, key: Sequence[str], text: str, *, skip_null_text: bool = False
) -> DataFrame:
    """Rows ``(*key, text, n_rows, n_names)`` for keys seen with two or more distinct texts.

    Texts compare exactly (case and spaces matter).  ``n_rows`` counts rows
    with that text; ``n_names`` the key's distinct texts.
    """
    src = df.where(F.col(text).isNotNull()) if skip_null_text else df
    pairs = src.groupBy(*key, text).agg(F.count(F.lit(1)).alias("n_rows"))
    # The window sees one row per distinct (key, text), never the raw rows.
    counted = pairs.withColumn("n_names", F.count(F.lit(1)).over(Window.partitionBy(*key)))
    return counted.where(F.col("n_names") >= 2).withColumn("n_names", F.col("n_names").cast("int"))


def repeated_keys(
    df: DataFrame,
    key: Sequence[str],
    value: str,
    *,
    prefix: str = "value",
    distinct_prefix: str = "values",
) -> DataFrame:
    """Keys held by two or more rows, and whether the repeats agree.

    Output: ``*key, n_rows, n_distinct_rows, n_distinct_<distinct_prefix>,
    min_<prefix>, max_<prefix>``.  Whole rows compare with NULLs equal; a
    NULL value counts as one distinct value.
    """
    # Dealt out by key once; both groupings below then find their rows together.
    distinct_rows = df.repartition(*key).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy(*key).agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        (
            F.count_distinct(value) + F.max(F.when(F.col(value).isNull(), 1).otherwise(0))
        ).alias(f"n_distinct_{distinct_prefix}"),
        F.min(value).alias(f"min_{prefix}"),
        F.max(value).alias(f"max_{prefix}"),
    )
    return per_key.where(F.col("n_rows") >= 2).select(
        *key,
        F.col("n_rows").cast("bigint"),
        F.col("n_distinct_rows").cast("bigint"),
        F.col(f"n_distinct_{distinct_prefix}").cast("bigint"),
        f"min_{prefix}",
        f"max_{prefix}",
    )


def compare_releases(old: DataFrame, new: DataFrame, key: Sequence[str], value: str) -> DataFrame:
    """Keys that a new release adds, removes or changes, with their distinct values in each.

    Values are listed in ascending order, NULL as one value at the end; the list of a
    release without the key is empty.  Both releases are reduced to distinct values
    before they meet in one grouping, so repeated rows never gather.
    """
    rows = old.select(*key, value, F.lit(True).alias("_old")).unionByName(
        new.select(*key, value, F.lit(False).alias("_old"))
    )

    def listed(side: Column) -> Column:
        values = F.sort_array(F.collect_set(F.when(side, F.col(value))))
        missing = F.max(side & F.col(value).isNull())
        return F.when(missing, F.concat(values, F.array(F.lit(None)))).otherwise(values)

    lists = rows.distinct().groupBy(*key).agg(
        listed(F.col("_old")).alias("old_values"), listed(~F.col("_old")).alias("new_values")
    )
    change = (
        F.when(F.size("old_values") == 0, "added")
        .when(F.size("new_values") == 0, "removed")
        .otherwise("changed")
    )
    return lists.where(F.col("old_values") != F.col("new_values")).select(
        *key, change.alias("change"), "old_values", "new_values"
    )


_LOW_BITS = (1 << 21) - 1


def rows_fingerprint(df: DataFrame) -> str:
    """A text that is the same for the same rows, repeats included, in any order and partitioning."""
    values = [v for c in df.columns for v in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    hashes = df.select(*[F.xxhash64(F.lit(seed), *values).alias(f"h{seed}") for seed in (1, 2)])
    # Sums of hashes don't depend on the order.  Each is summed in three parts of its bits, whose sums fit into 64.
    sums = [
        F.sum(part)
        for h in hashes.columns
        for part in (F.shiftright(h, 42), F.shiftright(h, 21).bitwiseAND(_LOW_BITS), F.col(h).bitwiseAND(_LOW_BITS))
    ]
    n, *parts = hashes.agg(F.count(F.lit(1)), *sums).first()
    if not n:
        return "0:None:None"
    return ":".join(str(x) for x in (n, *[(a << 42) + (b << 21) + c for a, b, c in (parts[:3], parts[3:])]))
