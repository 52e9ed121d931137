"""Jobs over a source folder: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds the raw inputs (see ``sheaf.sources.read_raw``).  Jobs
that store tables write them into one versioned warehouse under the session's
shared work folder (``spark.checkpoint.dir``), where they replace the table's
previous contents, and return the stored rows read back.  With ``crop_files``,
jobs bulk-load the crop rows from that folder of CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.operators.aggregates import distinct_rows
from sheaf.operators.joins import replicate
from sheaf.operators.keys import with_ordered_ids
from sheaf.operators.profile import null_profile, repeated_keys, text_variants
from sheaf.operators.quality import union_reports
from sheaf.plans import analytics
from sheaf.plans.dimensions import (
    chem_index_dim,
    element_dim,
    flag_dim,
    item_dim,
    temperature_dim,
)
from sheaf.plans.fact import all_areas_fact, append_to_fact, crop_fact
from sheaf.plans.flag_history import current_flags, flag_history
from sheaf.plans.observations import OBSERVATION, production_change, settle_observations
from sheaf.plans.refresh import (
    RawInputs,
    count_gate,
    dimension_key_checks,
    fact_not_null_checks,
    fact_reference_checks,
    refresh_star_schema,
    staging_frames,
    year_lookup_checks,
)
from sheaf.plans.staging import stage_chemical, stage_crop_files, stage_flags, stage_temperature
from sheaf.schema import ALL_TABLES, SPECS
from sheaf.session import materialize, scratch_path, work_root
from sheaf.sources import read_raw
from sheaf.sources.csv_files import read_csv_files, write_csv
from sheaf.sources.csv_lines import (
    FLAG_FIELDS,
    TEMPERATURE_FIELDS,
    invalid_utf8_lines,
    load_lines,
    quarantine_lines,
)
from sheaf.sources.json_fields import infer_fields, read_with_fields
from sheaf.sources.series import (
    flatten_series,
    last_updated_times,
    parse_series_lines,
    series_catalog,
)
from sheaf.tables.catalog import create_tables, insert_by_name, scan_tables
from sheaf.tables.layout import (
    bucket_count,
    pruning_report,
    search_report,
    write_bucketed,
    write_clustered,
    write_sorted,
)
from sheaf.tables.warehouse import Warehouse

# ---------------------------------------------------------------- inputs


def raw_inputs(spark: SparkSession, source_dir: str, crop_files: str | None = None) -> RawInputs:
    return RawInputs(
        temperature_lines=_lines(spark, source_dir, "temperature_csv"),
        flag_lines=read_raw(spark, source_dir, "flag_csv"),
        crop_rows=stage_crop_files(spark, crop_files) if crop_files else _crop(spark, source_dir),
        series_lines=read_raw(spark, source_dir, "series_lines"),
    )


def _crop(spark, source_dir) -> DataFrame:
    return read_raw(spark, source_dir, "crop_observations")


def _distinct_crop(spark, source_dir) -> DataFrame:
    crop = _crop(spark, source_dir)
    # Counted from the files' footers.
    return distinct_rows(crop, OBSERVATION, crop.count())


def _lines(spark, source_dir, name) -> DataFrame:
    return read_raw(spark, source_dir, name)


def _parsed_temperature(spark, source_dir) -> DataFrame:
    return stage_temperature(_lines(spark, source_dir, "temperature_csv"))


def _staged_temperature(spark, source_dir) -> DataFrame:
    """Staged temperature rows, stored once.

    Later filters and joins then reach a Parquet scan; on the lazy parse the
    optimizer would push them (and inferred NOT NULL filters) into the parse
    and run it twice.
    """
    return materialize(_parsed_temperature(spark, source_dir), "stage-temperature")


def _staged_flags(spark, source_dir) -> DataFrame:
    return stage_flags(read_raw(spark, source_dir, "flag_csv"))


def _staged_chemical(spark, source_dir) -> DataFrame:
    return stage_chemical(read_raw(spark, source_dir, "series_lines"))


def _temperature(spark, source_dir) -> DataFrame:
    """The temperature dimension, built from the stored staging rows and stored once."""
    return materialize(temperature_dim(_staged_temperature(spark, source_dir)), "temperature")


def _chem_index(spark, source_dir) -> DataFrame:
    """The chemical index dimension, stored once so lookups and checks reuse it."""
    return materialize(chem_index_dim(_staged_chemical(spark, source_dir)), "chem-index")


def _item(spark, source_dir) -> DataFrame:
    return item_dim(_crop(spark, source_dir))


def _fact(spark, source_dir) -> DataFrame:
    return crop_fact(
        _crop(spark, source_dir), _temperature(spark, source_dir), _chem_index(spark, source_dir)
    )


def _fact_rows(spark, source_dir, temperature=None, index=None) -> DataFrame:
    """The fact's rows without the surrogate key, for analyses that never read it."""
    return crop_fact(
        _crop(spark, source_dir),
        temperature if temperature is not None else _temperature(spark, source_dir),
        index if index is not None else _chem_index(spark, source_dir),
        with_ids=False,
    )


def _dimensions(spark, source_dir) -> dict[str, DataFrame]:
    """The five dimensions, each computed once and stored.

    They feed size-checked lookups, which count a dimension before
    broadcasting it; stored, the count reads footers and the broadcast reads
    a small table instead of re-running a scan of all crop rows.
    """
    crop = _crop(spark, source_dir)
    return {
        "temperature": _temperature(spark, source_dir),
        "agri_chem_prod_index": _chem_index(spark, source_dir),
        "item": materialize(item_dim(crop), "item"),
        "element": materialize(element_dim(crop), "element"),
        "flag": materialize(flag_dim(_staged_flags(spark, source_dir)), "flag"),
    }


def shared_warehouse(spark: SparkSession) -> Warehouse:
    """The warehouse that all jobs of this work folder publish into."""
    return Warehouse(spark, f"{work_root(spark)}/sheaf/warehouse")


def _store(spark: SparkSession, name: str, df: DataFrame, sort_by=()) -> DataFrame:
    """Replace table ``name`` of the shared warehouse with ``df``; the stored rows.

    Tables of the schema get the layout their spec declares.
    """
    warehouse = shared_warehouse(spark)
    with warehouse.running() as run:
        if name in SPECS:
            path = warehouse.write_spec(run, SPECS[name], df)
        else:
            path = warehouse.write(run, name, df, sort_by)
    warehouse.publish({name: path}, run_id=run)
    return warehouse.read_run(run, name)


# ---------------------------------------------------------------- staging


def stage_temperature_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly land temperature CSV lines loaded into the typed staging table."""
    return _store(spark, "stage_temperature", _parsed_temperature(spark, source_dir))


def stage_flag_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag definition CSV lines loaded into the flag staging table."""
    return _store(spark, "stage_flag", _staged_flags(spark, source_dir))


def extract_chem_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chemical index series flattened into its staging table."""
    return _store(spark, "stage_agri_chemical", _staged_chemical(spark, source_dir))


def stage_crop_csv(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Crop production CSV files bulk-loaded by position into the crop staging table."""
    return _store(spark, "stage_crop_production", stage_crop_files(spark, csv_dir))


def _load_staging(spark: SparkSession, source_dir: str, crop_files: str | None) -> dict[str, DataFrame]:
    """Write the four staging tables and publish them together; the stored tables.

    A malformed line fails its load, and then nothing is published.
    """
    warehouse = shared_warehouse(spark)
    with warehouse.running() as run:
        frames = staging_frames(raw_inputs(spark, source_dir, crop_files))
        paths = {n: warehouse.write_spec(run, SPECS[n], df) for n, df in frames.items()}
    warehouse.publish(paths, run_id=run)
    return {n: warehouse.read_run(run, n) for n in frames}


def stage_sources(spark: SparkSession, source_dir: str, crop_files: str | None = None) -> DataFrame:
    """Load all four sources, publish the staging tables together, report their row counts."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("table_name"), "n_rows")
        for n, df in _load_staging(spark, source_dir, crop_files).items()
    ]
    return union_reports(parts)


def csv_skip_header_lines(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """Temperature lines parsed after skipping the first ``n`` lines of every file."""
    return load_lines(_lines(spark, source_dir, "temperature_csv"), TEMPERATURE_FIELDS, skip_lines=n)


def replace_invalid_utf8(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that are not valid UTF-8, with their repaired text and bad-byte counts."""
    return invalid_utf8_lines(
        _lines(spark, source_dir, "temperature_csv"), "temperature_csv"
    ).unionByName(invalid_utf8_lines(read_raw(spark, source_dir, "flag_csv"), "flag_csv"))


def validate_csv_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Malformed temperature and flag lines with the reason; the quarantine table also keeps their bytes."""
    bad = quarantine_lines(
        _lines(spark, source_dir, "temperature_csv"), TEMPERATURE_FIELDS, "temperature_csv"
    ).unionByName(quarantine_lines(read_raw(spark, source_dir, "flag_csv"), FLAG_FIELDS, "flag_csv"))
    return _store(spark, "quarantine_csv_lines", bad).drop("raw")


def parse_auto_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Series update times in their ISO 8601 forms, as UTC timestamps."""
    return last_updated_times(parse_series_lines(read_raw(spark, source_dir, "series_lines")))


def scan_series_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every series record with metadata, point counts and period range."""
    return series_catalog(parse_series_lines(read_raw(spark, source_dir, "series_lines")))


def flatten_all_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every series flattened to one row per period and value."""
    return flatten_series(parse_series_lines(read_raw(spark, source_dir, "series_lines")))


def load_series_inferred_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """The JSON Lines bulk file loaded with the schema found in it; returns every field's path and type."""
    lines = read_raw(spark, source_dir, "series_lines")
    fields = materialize(infer_fields(lines), "series-fields")
    _store(spark, "series_records", read_with_fields(lines, fields))
    return fields


def csv_sink_chem_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chemical index points written as CSV with a header, then read back."""
    path = scratch_path(spark, "chem-series-csv")
    write_csv(_staged_chemical(spark, source_dir), path)
    return read_csv_files(spark, path, SPECS["stage_agri_chemical"].schema, multi_line=True)


# ---------------------------------------------------------------- dimensions and fact


def build_temperature_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The target country's yearly temperature dimension, stored and read back."""
    dim = temperature_dim(_staged_temperature(spark, source_dir))
    return _store(spark, "temperature", dim)


def build_chem_index_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct chemical index points with their keys, stored and read back."""
    dim = chem_index_dim(_staged_chemical(spark, source_dir))
    return _store(spark, "agri_chem_prod_index", dim)


def build_item_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct item codes and names over every area, stored and read back."""
    return _store(spark, "item", _item(spark, source_dir))


def build_element_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct elements with their unit when unambiguous, stored and read back."""
    return _store(spark, "element", element_dim(_crop(spark, source_dir)))


def build_flag_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct flag definitions, stored and read back."""
    return _store(spark, "flag", flag_dim(_staged_flags(spark, source_dir)))


def build_crop_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact, stored with rows of one item together and each file in year order."""
    return _store(spark, "crop_production", _fact(spark, source_dir))


def build_all_areas_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact of every area, with the temperature dimension of all countries, stored and read back."""
    yearly = analytics.temperature_by_country_year(_staged_temperature(spark, source_dir))
    keyed = with_ordered_ids(yearly.where("year > 1960"), "temperature_id", ["country", "year"])
    temperature = _store(spark, "temperature_all_countries", keyed)
    fact = all_areas_fact(
        _crop(spark, source_dir),
        temperature,
        _chem_index(spark, source_dir),
        read_raw(spark, source_dir, "area_countries"),
    )
    return _store(spark, "crop_production_all_areas", fact)


def track_flag_definitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every description each flag has had; stored with the flag dimension of the current ones."""
    history = materialize(flag_history(read_raw(spark, source_dir, "flag_csv")), "flag-history")
    history = flag_history(read_raw(spark, source_dir, "flag_updates_csv"), history)
    warehouse = shared_warehouse(spark)
    with warehouse.running() as run:
        tables = {"flag_history": warehouse.write(run, "flag_history", history)}
        stored = warehouse.read_run(run, "flag_history")
        tables["flag"] = warehouse.write_spec(run, SPECS["flag"], current_flags(stored))
    warehouse.publish(tables, run_id=run)
    return stored


def settle_crop_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """One settled figure per observation, stored and read back."""
    return _store(spark, "crop_settled", settle_observations(_crop(spark, source_dir)), ("area_code", "item_code"))


def number_all_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every crop row of all areas with a dense, repeatable ``row_id``."""
    order = [
        "area_code", "item_code", "element_code", "year", "value", "flag_code", "note",
        "area", "item", "unit",
    ]
    crop = _crop(spark, source_dir).select(*order)
    return with_ordered_ids(crop, "row_id", order)


def distinct_crop_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crop observations without exact repeats (all twelve columns, NULLs equal)."""
    return _distinct_crop(spark, source_dir)


def append_crop_batch(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Append ``batch`` to fact table ``table``, numbering it after the current largest key."""
    existing = spark.table(table)
    insert_by_name(append_to_fact(existing, batch), table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def fact_pruning_report(
    spark: SparkSession, source_dir: str, first_year: int = 2000, last_year: int = 2010
) -> DataFrame:
    """Files, row groups and rows of the stored fact that a year range has to read, against all."""
    return pruning_report(build_crop_fact(spark, source_dir), "year", first_year, last_year)


# ---------------------------------------------------------------- checks and gates


def gate_staging_counts(spark: SparkSession, source_dir: str, crop_files: str | None = None) -> DataFrame:
    """Row counts of the loaded staging tables; raises if one is empty."""
    return count_gate(spark, _load_staging(spark, source_dir, crop_files), "staging gate")


def gate_dimension_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the five dimensions; raises if one is empty."""
    return count_gate(spark, _dimensions(spark, source_dir), "dimension gate")


def gate_fact_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of the fact; raises if it is empty."""
    return count_gate(spark, {"crop_production": _fact_rows(spark, source_dir)}, "fact gate")


def check_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unique, non-NULL keys of the five dimensions and the fact."""
    tables = _dimensions(spark, source_dir)
    tables["crop_production"] = crop_fact(
        _crop(spark, source_dir), tables["temperature"], tables["agri_chem_prod_index"]
    )
    return dimension_key_checks(tables)


def check_year_unique_for_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """At most one row per year in the two yearly dimensions."""
    return year_lookup_checks(_temperature(spark, source_dir), _chem_index(spark, source_dir))


def check_fact_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs in the fact's four required columns."""
    return fact_not_null_checks(_fact(spark, source_dir))


def check_fact_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact references with no matching dimension key."""
    tables = _dimensions(spark, source_dir)
    tables["crop_production"] = _fact_rows(
        spark, source_dir, tables["temperature"], tables["agri_chem_prod_index"]
    )
    return fact_reference_checks(tables)


def refresh(spark: SparkSession, source_dir: str, crop_files: str | None = None) -> DataFrame:
    """The full refresh of the shared warehouse; returns the quality report."""
    return refresh_star_schema(spark, shared_warehouse(spark), raw_inputs(spark, source_dir, crop_files))


def publish_all_tables_atomically(
    spark: SparkSession, source_dir: str, crop_files: str | None = None
) -> DataFrame:
    """Refresh, publishing all ten tables with one manifest; list what readers now see."""
    warehouse = shared_warehouse(spark)
    refresh_star_schema(spark, warehouse, raw_inputs(spark, source_dir, crop_files))
    published = warehouse.published()
    parts = [
        warehouse.read(spec.name).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(spec.name).alias("table_name"), F.lit(published[spec.name]).alias("location"),
            "n_rows",
        )
        for spec in ALL_TABLES
    ]
    return union_reports(parts)


def create_and_scan_tables(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Create the ten typed catalog tables when missing and scan them all by name.

    Existing tables keep their rows and schema.  Without ``database``, the tables
    are created in a fresh one and are empty.
    """
    root = scratch_path(spark, "catalog")
    database = database or f"sheaf_{root.rsplit('-', 1)[-1][:12]}"
    names = create_tables(spark, database, root, ALL_TABLES)
    return scan_tables(spark, database, names)


# ---------------------------------------------------------------- layout


def write_fact_bucketed_by_item(
    spark: SparkSession, source_dir: str, n_buckets: int | None = None
) -> DataFrame:
    """The fact saved bucketed by item and sorted by year, read back from the catalog."""
    # Counted from the files' footers; the fact has hardly more rows than its source.
    n_buckets = n_buckets or bucket_count(_crop(spark, source_dir).count())
    path = scratch_path(spark, "fact-bucketed")
    table = f"crop_production_bucketed_{path.rsplit('-', 1)[-1][:12]}"
    write_bucketed(_fact(spark, source_dir), table, path, "item_code", n_buckets, ["year"])
    return spark.table(table)


def write_sorted_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crop observations stored in year order (per-file year ranges), read back."""
    path = scratch_path(spark, "crop-by-year")
    crop = _crop(spark, source_dir)
    # Counted from the files' footers.
    write_sorted(crop, path, ["year"], split_by=["area_code", "item_code"], n_rows=crop.count())
    return spark.read.parquet(path)


def store_crops_by_area_and_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crop observations stored for searches by area and by year, and the rows that each search reads."""
    path = scratch_path(spark, "crop-by-area-and-year")
    write_clustered(_crop(spark, source_dir), path, ["area_code", "year"])
    return search_report(spark.read.parquet(path), ["area_code", "year"])


def filter_area_year_range(
    spark: SparkSession, source_dir: str, area: str = "Republic of Calvera", after_year: int = 1960
) -> DataFrame:
    """One area's crop rows after a year, as predicates the Parquet scan applies."""
    crop = _crop(spark, source_dir)
    return crop.where((F.col("area") == F.lit(area)) & (F.col("year") >= F.lit(after_year + 1)))


def replicated_dimension_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact row with its dimension attributes, dimensions broadcast to the fact."""
    return _denormalized(spark, source_dir, None, None)


def denormalized_fact_view(
    spark: SparkSession, source_dir: str, first_year: int = 2000, last_year: int = 2010
) -> DataFrame:
    """Fact rows of a year range with item, element and flag names attached."""
    return _denormalized(spark, source_dir, first_year, last_year)


def _denormalized(spark, source_dir, first_year, last_year) -> DataFrame:
    dims = _dimensions(spark, source_dir)
    fact = crop_fact(_crop(spark, source_dir), dims["temperature"], dims["agri_chem_prod_index"])
    return analytics.denormalized_fact(
        fact, dims["item"], dims["element"], dims["flag"], dims["temperature"],
        dims["agri_chem_prod_index"], first_year, last_year,
    )


# ---------------------------------------------------------------- analyses


def production_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly production of the target area and its change from the year before."""
    return analytics.production_trend(_fact_rows(spark, source_dir))


def production_trend_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly production and its change for every area at once."""
    return analytics.production_trend_by_area(_distinct_crop(spark, source_dir))


def production_change_by_cause(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change in each area's and crop's production, split into the parts of harvested area and yield."""
    return production_change(settle_crop_observations(spark, source_dir))


def top_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most produced items of the target area."""
    return analytics.top_items(_fact_rows(spark, source_dir), _item(spark, source_dir))


def top_items_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five most produced items of every area."""
    return analytics.top_items_by_area(_distinct_crop(spark, source_dir))


def top_items_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each year's five leading items with their rank a year earlier."""
    return analytics.top_items_by_year(_fact_rows(spark, source_dir), _item(spark, source_dir))


def production_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of yearly production with temperature and the chemical index."""
    temperature, index = _temperature(spark, source_dir), _chem_index(spark, source_dir)
    fact = _fact_rows(spark, source_dir, temperature, index)
    return analytics.production_correlation(fact, temperature, index)


def production_correlation_by_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same correlations per item."""
    temperature, index = _temperature(spark, source_dir), _chem_index(spark, source_dir)
    fact = _fact_rows(spark, source_dir, temperature, index)
    return analytics.production_correlation(fact, temperature, index, by=("item_code",))


def production_climate_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares fit of yearly production on temperature and the index."""
    temperature, index = _temperature(spark, source_dir), _chem_index(spark, source_dir)
    fact = _fact_rows(spark, source_dir, temperature, index)
    return analytics.production_climate_regression(fact, temperature, index)


def trend_slope_by_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares yearly growth of each item's production."""
    return analytics.trend_slope_by_item(_fact_rows(spark, source_dir))


def fact_years_missing_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fact year, rows without a temperature or index key."""
    return analytics.years_missing_dimensions(_fact_rows(spark, source_dir))


def yearly_item_element_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year, item and element: total, rows and NULL values."""
    return analytics.yearly_item_element_totals(_fact_rows(spark, source_dir))


def chem_index_history_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Index years marked as historical or forecast."""
    return analytics.chem_index_history_split(_chem_index(spark, source_dir))


def area_temperature_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per area, correlation of production with its own country's temperature."""
    return analytics.area_temperature_correlation(
        _crop(spark, source_dir),
        _staged_temperature(spark, source_dir),
        read_raw(spark, source_dir, "area_countries"),
    )


def yield_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observations whose reported yield disagrees with production over area harvested."""
    return analytics.yield_consistency(_crop(spark, source_dir))


def flag_mix_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fact year, the share of rows under each provenance flag."""
    return analytics.flag_mix_by_year(_fact_rows(spark, source_dir), _staged_flags(spark, source_dir))


def temperature_anomaly_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The target country's yearly mean temperature against its 1961-1990 normal."""
    return analytics.temperature_anomaly(_staged_temperature(spark, source_dir))


def lagged_index_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of yearly production with the chemical index 0 to 3 years earlier."""
    index = _chem_index(spark, source_dir)
    return analytics.lagged_index_correlation(_fact_rows(spark, source_dir, index=index), index)


def temperature_by_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly mean temperature and summed uncertainty of every country."""
    return analytics.temperature_by_country_year(_staged_temperature(spark, source_dir))


# ---------------------------------------------------------------- profiles


def element_unit_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Elements seen with more than one unit, with each unit's rows."""
    v = text_variants(_crop(spark, source_dir), ["element_code", "element"], "unit", skip_null_text=True)
    return v.select("element_code", "element", "unit", "n_rows")


def list_item_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item codes seen with more than one name, with each name's rows."""
    v = text_variants(_crop(spark, source_dir), ["item_code"], "item")
    return v.select("item_code", "item", "n_rows", "n_names")


def area_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area codes seen with more than one spelling, with each spelling's rows."""
    v = text_variants(_crop(spark, source_dir), ["area_code"], "area")
    return v.select("area_code", "area", "n_rows")


def list_orphan_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag codes used by crop rows that the flag definitions lack, with their row counts."""
    used = (
        _crop(spark, source_dir)
        .where(F.col("flag_code").isNotNull())
        .groupBy("flag_code")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    defined = _staged_flags(spark, source_dir).select("flag_code").where(
        F.col("flag_code").isNotNull()
    ).distinct()
    return used.join(replicate(defined), "flag_code", "left_anti")


def duplicate_observation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observations reported more than once and whether the repeats agree."""
    return repeated_keys(
        _crop(spark, source_dir), ["area_code", "item_code", "element_code", "year"], "value"
    )


def late_temperature_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country-months staged more than once and whether they disagree."""
    return repeated_keys(
        _staged_temperature(spark, source_dir),
        ["country", "dt"],
        "average_temperature",
        prefix="temperature",
        distinct_prefix="temperatures",
    ).drop("n_distinct_rows")


def crop_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count of every crop observation column."""
    return null_profile(_crop(spark, source_dir))


def approx_distinct_items_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct item codes per area, estimated with a mergeable HLL sketch per task."""
    return _crop(spark, source_dir).groupBy("area_code").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("item_code", 12)).cast("bigint").alias(
            "n_items_estimate"
        )
    )


def approx_value_quantiles_by_element(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of values per element, from quantile sketches."""
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], 10000)
    agg = _crop(spark, source_dir).groupBy("element_code").agg(
        F.count("value").alias("n_values"), q.alias("_q")
    )
    return agg.select(
        "element_code",
        "n_values",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )

