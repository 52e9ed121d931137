"""Generic aggregation operators: period totals, change over time, top-k and ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def totals(df: DataFrame, by: Sequence[str], value: str = "value", name: str = "total") -> DataFrame:
    """Sum of ``value`` per group (NULL when every value is NULL)."""
    return df.groupBy(*by).agg(F.sum(value).alias(name))


def change_from_previous(
    df: DataFrame, order: str, value: str = "total", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``change`` and ``pct_change`` against the previous row in ``order``.

    ``change`` is NULL on the first row or when either value is NULL;
    ``pct_change`` also when the previous value is 0.  The window is
    partitioned by ``partition_by``; without it the input must be small (one
    row per year, for example).
    """
    w = Window.partitionBy(*partition_by).orderBy(order)
    with_prev = df.withColumn("_prev", F.lag(value).over(w))
    prev = F.col("_prev")
    change = F.col(value) - prev
    return (
        with_prev.withColumn("change", change)
        .withColumn("pct_change", F.when(prev != 0, change / prev))
        .drop("_prev")
    )


#: A task that sorts rows or removes repeats holds about so many.
_ROWS_PER_TASK = 1_000_000


def more_tasks(df: DataFrame, n_rows: int) -> list[int]:
    """How many tasks ``n_rows`` need, if more than Spark is sure to use; else nothing.

    Adaptive execution joins small shuffle blocks, as measured after compression, until about
    one task a core is left.  Rows that compress well would then fill a task's memory.
    """
    needed = n_rows // _ROWS_PER_TASK + 1
    spark = df.sparkSession
    least = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return [needed] if needed > least else []


def distinct_rows(df: DataFrame, by: Sequence[str], n_rows: int = 0) -> DataFrame:
    """``df`` without exact repeats, NULLs equal; ``by`` names filled columns with many values.

    Rows are dealt out before repeats are looked for, not after: with few repeats, each task
    that reads the rows would else keep nearly all of them in memory.  With ``n_rows``, the
    number of tasks grows with the rows, so that the memory of each does not.
    """
    return df.repartition(*more_tasks(df, n_rows), *by).distinct()


def top_k(
    df: DataFrame, k: int, order: Sequence, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k.

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps its
    best ``k`` rows and only those reach the final merge.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], k: int, order: Sequence, rank_col: str = "rank"
) -> DataFrame:
    """Within each group the first ``k`` rows in ``order``, ranked 1..k (ties broken by ``order``)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(
        F.col(rank_col) <= k
    )


def competition_rank(
    df: DataFrame, group: Sequence[str], value: str, rank_col: str = "rank"
) -> DataFrame:
    """``rank`` = 1 + rows of the group with a strictly larger ``value``; NULL values unranked."""
    w = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return df.where(F.col(value).isNotNull()).withColumn(rank_col, F.rank().over(w).cast("int"))
