"""The yearly refresh: stage, check, build dimensions, check, build fact, check, publish.

Every table of a run is written to its own new folder of a ``Warehouse``;
later steps read the written tables back, so each phase is computed once and
the lineage stays short.  Row-count gates stop the run (raising
``QualityGateError``); key, NOT NULL and reference checks are reported.  Only
after the last gate passes are all ten tables published together, so a run
that stops part way changes nothing readers see, and rerunning it from the
start reaches the same tables as one clean run.

With ``only_changed``, tables whose sources hold the same rows as when they were last
published keep their files; the sources are told apart by fingerprints in the manifest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.functions.text import utf8_text
from sheaf.operators.profile import rows_fingerprint
from sheaf.operators.quality import (
    foreign_keys,
    gate,
    not_null,
    row_count,
    union_reports,
    unique_key,
)
from sheaf.plans.dimensions import (
    DEFAULT_AFTER_YEAR,
    DEFAULT_COUNTRY,
    chem_index_dim,
    element_dim,
    flag_dim,
    item_dim,
    temperature_dim,
)
from sheaf.plans.fact import DEFAULT_AREA, crop_fact
from sheaf.plans.staging import stage_chemical, stage_crop_files, stage_flags, stage_temperature
from sheaf.schema import (
    ALL_TABLES,
    CROP_PRODUCTION,
    REPORT,
    SPECS,
    STAGE_CROP_PRODUCTION,
    TableSpec,
)
from sheaf.sources.series import DEFAULT_SERIES_NAME
from sheaf.sources.text_files import read_lines
from sheaf.tables.catalog import point_tables_at
from sheaf.tables.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshParams:
    """The model's literals, as parameters."""

    country: str = DEFAULT_COUNTRY
    after_year: int = DEFAULT_AFTER_YEAR
    area: str = DEFAULT_AREA
    series_name: str = DEFAULT_SERIES_NAME


@dataclass(frozen=True)
class RawInputs:
    """The four raw sources as DataFrames; line tables start with ``header_lines`` lines to skip."""

    temperature_lines: DataFrame
    flag_lines: DataFrame
    crop_rows: DataFrame
    series_lines: DataFrame
    header_lines: int = 1


def file_inputs(
    spark: SparkSession, temperature: str, flags: str, crop: str, series: str, header_lines: int = 1
) -> RawInputs:
    """The four raw sources read from three folders (or files) of CSV and one of JSON Lines."""
    return RawInputs(
        temperature_lines=read_lines(spark, temperature, header_lines),
        flag_lines=read_lines(spark, flags, header_lines),
        crop_rows=stage_crop_files(spark, crop, header_lines),
        series_lines=read_lines(spark, series).withColumn("line", utf8_text("raw")),
        header_lines=0,
    )


#: The sources that each table's rows come from.
SOURCES_OF = {
    "stage_temperature": ("temperature",),
    "stage_flag": ("flag",),
    "stage_crop_production": ("crop",),
    "stage_agri_chemical": ("series",),
    "temperature": ("temperature",),
    "agri_chem_prod_index": ("series",),
    "item": ("crop",),
    "element": ("crop",),
    "flag": ("flag",),
    "crop_production": ("crop", "series", "temperature"),
}


def source_notes(raw: RawInputs, params: RefreshParams) -> dict[str, str]:
    """For each table, the rows of its sources as fingerprints, and the parameters."""

    def data(lines: DataFrame) -> DataFrame:
        skipped = lines.where(F.col("line_no") > raw.header_lines) if raw.header_lines else lines
        return skipped.select("raw")

    prints = {
        "temperature": rows_fingerprint(data(raw.temperature_lines)),
        "flag": rows_fingerprint(data(raw.flag_lines)),
        "crop": rows_fingerprint(raw.crop_rows),
        "series": rows_fingerprint(raw.series_lines.select("line")),
    }
    return {t: " ".join([*(f"{s}={prints[s]}" for s in names), repr(params)]) for t, names in SOURCES_OF.items()}


class StopAfter(Exception):
    """Raised by a ``stop_after`` hook to end a run early (used to rehearse retries)."""


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Bind ``df``'s columns by position to ``spec``'s names and types."""
    fields = spec.schema.fields
    if len(df.columns) != len(fields):
        raise ValueError(f"{spec.name}: expected {len(fields)} columns, got {len(df.columns)}")
    return df.select(
        *[F.col(f"`{src}`").cast(f.dataType).alias(f.name) for src, f in zip(df.columns, fields)]
    )


def staging_frames(raw: RawInputs, params: RefreshParams = RefreshParams()) -> dict[str, DataFrame]:
    return {
        "stage_temperature": stage_temperature(raw.temperature_lines, raw.header_lines),
        "stage_flag": stage_flags(raw.flag_lines, raw.header_lines),
        "stage_crop_production": conform(raw.crop_rows, STAGE_CROP_PRODUCTION),
        "stage_agri_chemical": stage_chemical(raw.series_lines, params.series_name),
    }


def dimension_frames(staged: dict[str, DataFrame], params: RefreshParams) -> dict[str, DataFrame]:
    crop = staged["stage_crop_production"]
    return {
        "temperature": temperature_dim(staged["stage_temperature"], params.country, params.after_year),
        "agri_chem_prod_index": chem_index_dim(staged["stage_agri_chemical"]),
        "item": item_dim(crop),
        "element": element_dim(crop),
        "flag": flag_dim(staged["stage_flag"]),
    }


def dimension_key_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """``primary_key`` rows for the five dimensions and the fact."""
    keyed = [
        ("item", "item_code"),
        ("element", "element_code"),
        ("flag", "flag_code"),
        ("temperature", "temperature_id"),
        ("agri_chem_prod_index", "production_id"),
        ("crop_production", "crop_production_id"),
    ]
    return union_reports(unique_key(t, tables[t], [k]) for t, k in keyed)


def fact_not_null_checks(fact: DataFrame) -> DataFrame:
    return not_null("crop_production", fact, CROP_PRODUCTION.required)


def fact_reference_checks(tables: dict[str, DataFrame]) -> DataFrame:
    refs = [(col, tables[t], tcol) for col, t, tcol in CROP_PRODUCTION.references]
    return foreign_keys("crop_production", tables["crop_production"], refs)


def year_lookup_checks(temperature: DataFrame, chem_index: DataFrame) -> DataFrame:
    """At most one row per year in each yearly dimension (else fact rows would repeat)."""
    return union_reports(
        [
            unique_key("temperature", temperature, ["year"], "unique_year"),
            unique_key("agri_chem_prod_index", chem_index, ["year"], "unique_year"),
        ]
    )


def count_gate(spark: SparkSession, tables: dict[str, DataFrame], label: str) -> DataFrame:
    return gate(spark, union_reports(row_count(n, df) for n, df in tables.items()), label)


def refresh_star_schema(
    spark: SparkSession,
    warehouse: Warehouse,
    raw: RawInputs,
    params: RefreshParams = RefreshParams(),
    stop_after: str | None = None,
    database: str | None = None,
    only_changed: bool = False,
) -> DataFrame:
    """Run the full refresh and publish it; returns the quality report.

    ``only_changed`` leaves tables as they are whose sources and parameters didn't change since they
    were published; the checks still cover all tables.

    ``stop_after`` (``staging``, ``dimensions`` or ``fact``) ends the run with
    ``StopAfter`` once that phase is written, before anything is published.
    With ``database``, the catalog tables of that database are pointed at
    the published folders afterwards, so they can be read by name.
    """
    notes = source_notes(raw, params) if only_changed else {}
    known = warehouse.notes() if only_changed else {}
    reused = {t: warehouse.published()[t] for t, note in notes.items() if known.get(t) == note}
    with warehouse.running() as run:

        def write_all(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
            for name in frames.keys() - reused.keys():
                warehouse.write_spec(run, SPECS[name], frames[name])
            return {name: warehouse.read(name) if name in reused else warehouse.read_run(run, name) for name in frames}

        staged = write_all(staging_frames(raw, params))
        staging_report = count_gate(spark, staged, "staging gate")
        if stop_after == "staging":
            raise StopAfter("staging")

        dims = write_all(dimension_frames(staged, params))
        dimension_report = count_gate(spark, dims, "dimension gate")
        if stop_after == "dimensions":
            raise StopAfter("dimensions")

        # Numbering the fact's rows stores them, so it isn't begun for a table that stays.
        fact = None if "crop_production" in reused else crop_fact(
            staged["stage_crop_production"], dims["temperature"], dims["agri_chem_prod_index"],
            params.area,
        )
        tables = {**dims, **write_all({"crop_production": fact})}
        fact_report = count_gate(spark, {"crop_production": tables["crop_production"]}, "fact gate")
        if stop_after == "fact":
            raise StopAfter("fact")
        checks = gate_free_checks(spark, tables)

    written = {name: warehouse.run_path(run, name) for name in [*staged, *tables] if name not in reused}
    if written:
        new_notes = {name: notes[name] for name in written if name in notes}
        warehouse.publish(written, run_id=run, unchanged=reused, notes=new_notes)
    locations = {**reused, **written}
    if database is not None:
        point_tables_at(spark, database, locations, ALL_TABLES)
    return union_reports([staging_report, dimension_report, fact_report, checks])


def gate_free_checks(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Key, NOT NULL and reference checks, collected once (reported, never enforced)."""
    report = union_reports(
        [
            dimension_key_checks(tables),
            fact_not_null_checks(tables["crop_production"]),
            fact_reference_checks(tables),
        ]
    )
    return spark.createDataFrame(report.collect(), REPORT)
