"""Catalog tables: create if missing, scan by name, insert by name, safe overwrite.

Tables are external Parquet tables whose location is a versioned folder.
Replacing contents writes a new folder, checks it, and only then moves the
table's location with one catalog operation, so readers see the old rows
until the switch and the old folder survives a failed write.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.operators.quality import gate, row_count, union_reports
from sheaf.schema import TableSpec
from sheaf.sources.csv_files import read_csv_files


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def create_tables(
    spark: SparkSession, database: str, root: str, specs: Iterable[TableSpec]
) -> list[str]:
    """``CREATE TABLE IF NOT EXISTS`` each spec under ``root``; existing tables are untouched."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root.rstrip('/')}/_db'")
    names = []
    for spec in specs:
        location = f"{root.rstrip('/')}/{spec.name}/v-initial"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified(database, spec.name)} ({spec.sql_columns}) "
            f"USING parquet LOCATION '{location}'"
        )
        names.append(spec.name)
    return names


def scan_tables(spark: SparkSession, database: str, names: Iterable[str]) -> DataFrame:
    """``table_name, n_columns, n_rows`` of each table, read back by name."""
    parts = []
    for name in names:
        table = spark.table(qualified(database, name))
        parts.append(
            table.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"),
                F.lit(len(table.columns)).cast("int").alias("n_columns"),
                F.col("n_rows").cast("bigint"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def insert_by_name(df: DataFrame, table: str) -> None:
    """Append ``df`` to ``table`` matching columns by name (``insertInto`` binds by position)."""
    columns = df.sparkSession.table(table).columns
    df.select(*columns).write.insertInto(table)


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    raise KeyError(f"{table} has no location")


def publish_overwrite(
    spark: SparkSession,
    table: str,
    df: DataFrame,
    check: Callable[[DataFrame], None] | None = None,
) -> str:
    """Replace ``table``'s rows with ``df`` so readers see old or new rows, never a mix.

    Writes to a new sibling folder, reads it back and runs ``check`` (which
    raises to refuse it), then repoints the table.  On any failure the table
    keeps its old location and rows, and the error propagates.
    """
    old = table_location(spark, table).rstrip("/")
    parent = old.rsplit("/", 1)[0]
    new = f"{parent}/v-{uuid.uuid4().hex}"
    columns = spark.table(table).columns
    df.select(*columns).write.mode("errorifexists").parquet(new)
    written = spark.read.parquet(new)
    if check is not None:
        check(written)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new}'")
    spark.catalog.refreshTable(table)
    return new


def point_tables_at(
    spark: SparkSession, database: str, locations: dict[str, str], specs: Iterable[TableSpec]
) -> None:
    """Create missing catalog tables and move each to its published folder.

    Each move is one catalog operation, so a reader of one table sees old or
    new rows; for one instant across all tables, read through the warehouse
    manifest instead.
    """
    by_name = {s.name: s for s in specs}
    for name, location in locations.items():
        table = qualified(database, name)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({by_name[name].sql_columns}) "
            f"USING parquet LOCATION '{location}'"
        )
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)


def load_table(
    spark: SparkSession,
    table: str,
    df: DataFrame,
    *,
    overwrite: bool = False,
    check: Callable[[DataFrame], None] | None = None,
) -> None:
    """Load ``df`` (for example the result of ``spark.sql``) into an existing table.

    Append binds columns by name; overwrite replaces the rows safely (new
    folder, ``check``, then a location switch), so a failed load leaves the
    old rows in place.
    """
    if overwrite:
        publish_overwrite(spark, table, df, check)
    else:
        insert_by_name(df, table)
        spark.catalog.refreshTable(table)


def check_row_counts(spark: SparkSession, tables: Iterable[str]) -> DataFrame:
    """Row-count report of catalog tables by name; raises if any is empty."""
    return gate(spark, union_reports(row_count(t, spark.table(t)) for t in tables), "row counts")


def stage_csv_files(
    spark: SparkSession,
    database: str,
    root: str,
    spec: TableSpec,
    path: str | list[str],
    *,
    overwrite: bool = True,
    **csv_options,
) -> DataFrame:
    """Bulk-load CSV files by position into the catalog table of ``spec``.

    Creates the table under ``root`` if it is missing, reads the files with
    ``read_csv_files`` (``sep``, ``header_lines``, ``date_format``,
    ``timestamp_format``, ``encoding``, ``multi_line``), and replaces the
    rows safely (``overwrite``) or appends them by name.  A malformed record
    fails the load and leaves the table's rows as they were.
    """
    create_tables(spark, database, root, [spec])
    table = qualified(database, spec.name)
    rows = read_csv_files(spark, path, spec.schema, **csv_options)
    load_table(spark, table, rows, overwrite=overwrite)
    return spark.table(table)
