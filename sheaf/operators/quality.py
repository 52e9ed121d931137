"""Data-quality checks as report DataFrames, and gates that stop a run.

Every check returns rows ``(table_name, check_name, n_rows, n_violations,
passed)``.  Checks are aggregates that run on the executors; only a gate
collects the (tiny) report to the driver and raises when a row fails.
Declared constraints that Parquet does not enforce (primary key, NOT NULL,
foreign key) become queries here.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.operators.joins import DEFAULT_BROADCAST_BYTES, replicate
from sheaf.schema import REPORT


class QualityGateError(RuntimeError):
    """A gate found a failing check; ``report`` holds every row of the gate."""

    def __init__(self, message: str, report: list):
        super().__init__(message)
        self.report = report


def _report(table: str, check: str, n_rows: Column, n_violations: Column) -> list[Column]:
    return [
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        n_rows.cast("bigint").alias("n_rows"),
        n_violations.cast("bigint").alias("n_violations"),
        (n_violations == 0).alias("passed"),
    ]


def row_count(table: str, df: DataFrame) -> DataFrame:
    """Count the rows; an empty table is a violation."""
    counted = df.agg(F.count(F.lit(1)).alias("n"))
    return counted.select(
        *_report(table, "row_count", F.col("n"), F.when(F.col("n") == 0, 1).otherwise(0))
    )


def unique_key(
    table: str, df: DataFrame, key: Sequence[str], check: str = "primary_key"
) -> DataFrame:
    """Rows whose key is NULL, plus every row whose key occurs more than once.

    One aggregation by key (with map-side partial counts), then a global sum.
    """
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    bad = F.when(any_null | (F.col("_n") > 1), F.col("_n")).otherwise(0)
    totals = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("n"),
        F.coalesce(F.sum(bad), F.lit(0)).alias("v"),
    )
    return totals.select(*_report(table, check, F.col("n"), F.col("v")))


def not_null(table: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One report row per column: the rows where it is NULL.  One pass over ``df``."""
    counts = df.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(columns)],
    )
    rows = F.array(
        *[
            F.struct(*_report(table, f"not_null:{c}", F.col("n"), F.col(f"_null_{i}")))
            for i, c in enumerate(columns)
        ]
    )
    return counts.select(F.inline(rows))


def foreign_keys(
    table: str,
    df: DataFrame,
    references: Iterable[tuple[str, DataFrame, str]],
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Non-NULL references with no matching key in their dimension, one row per reference.

    The fact is read once: each dimension's distinct keys are joined (left,
    replicated when small) and the misses of all references are counted in a
    single aggregate.
    """
    references = list(references)
    joined = df.select(*[F.col(col).alias(f"_fk{i}") for i, (col, _, _) in enumerate(references)])
    for i, (_, dim, dim_col) in enumerate(references):
        keys = dim.select(F.col(dim_col).alias(f"_pk{i}")).where(F.col(f"_pk{i}").isNotNull())
        keys = keys.distinct().withColumn(f"_hit{i}", F.lit(True))
        joined = joined.join(
            replicate(keys, max_broadcast_bytes), F.col(f"_fk{i}") == F.col(f"_pk{i}"), "left"
        )
    counts = joined.agg(
        F.count(F.lit(1)).alias("n"),
        *[
            F.count_if(F.col(f"_fk{i}").isNotNull() & F.col(f"_hit{i}").isNull()).alias(f"_v{i}")
            for i in range(len(references))
        ],
    )
    rows = F.array(
        *[
            F.struct(*_report(table, f"foreign_key:{col}", F.col("n"), F.col(f"_v{i}")))
            for i, (col, _, _) in enumerate(references)
        ]
    )
    return counts.select(F.inline(rows))


def union_reports(reports: Iterable[DataFrame]) -> DataFrame:
    reports = list(reports)
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def gate(spark: SparkSession, report: DataFrame, label: str = "quality gate") -> DataFrame:
    """Collect ``report``; raise ``QualityGateError`` if any row failed, else return it.

    The returned DataFrame holds the collected rows, so reading it does not
    re-run the checks.
    """
    rows = report.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        names = ", ".join(f"{r['table_name']}/{r['check_name']}" for r in failed)
        raise QualityGateError(f"{label} failed: {names}", rows)
    return spark.createDataFrame(rows, REPORT)
