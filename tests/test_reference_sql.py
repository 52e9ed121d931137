"""Every job that has reference SQL returns the same rows as DuckDB running it."""

import os

import pytest

from sheaf.plans import jobs, reference_sql
from tests.compare import diff, duckdb_rows

JOBS = {
    "stage_temperature": jobs.stage_temperature_lines,
    "stage_flags": jobs.stage_flag_lines,
    "extract_chem_series": jobs.extract_chem_series,
    "build_temperature_dim": jobs.build_temperature_dim,
    "build_chem_index_dim": jobs.build_chem_index_dim,
    "build_item_dim": jobs.build_item_dim,
    "build_element_dim": jobs.build_element_dim,
    "build_flag_dim": jobs.build_flag_dim,
    "build_crop_fact": jobs.build_crop_fact,
    "production_trend": jobs.production_trend,
    "top_items": jobs.top_items,
    "top_items_by_year": jobs.top_items_by_year,
    "production_correlation": jobs.production_correlation,
    "production_correlation_by_item": jobs.production_correlation_by_item,
    "production_trend_by_area": jobs.production_trend_by_area,
    "top_items_by_area": jobs.top_items_by_area,
    "fact_years_missing_dimensions": jobs.fact_years_missing_dimensions,
    "trend_slope_by_item": jobs.trend_slope_by_item,
    "yearly_item_element_totals": jobs.yearly_item_element_totals,
    "chem_index_history_split": jobs.chem_index_history_split,
    "denormalized_fact_view": jobs.denormalized_fact_view,
    "replicated_dimension_join": jobs.replicated_dimension_join,
    "filter_area_year_range": jobs.filter_area_year_range,
    "distinct_crop_observations": jobs.distinct_crop_observations,
    "number_all_observations": jobs.number_all_observations,
    "element_unit_conflicts": jobs.element_unit_conflicts,
    "list_item_name_conflicts": jobs.list_item_name_conflicts,
    "area_name_variants": jobs.area_name_variants,
    "list_orphan_flags": jobs.list_orphan_flags,
    "duplicate_observation_report": jobs.duplicate_observation_report,
    "late_temperature_corrections": jobs.late_temperature_corrections,
    "temperature_by_country_year": jobs.temperature_by_country_year,
    "crop_null_profile": jobs.crop_null_profile,
    "gate_staging_counts": jobs.gate_staging_counts,
    "stage_sources": jobs.stage_sources,
    "gate_dimension_counts": jobs.gate_dimension_counts,
    "gate_fact_counts": jobs.gate_fact_counts,
    "check_dimension_keys": jobs.check_dimension_keys,
    "check_year_unique_for_lookup": jobs.check_year_unique_for_lookup,
    "check_fact_not_null": jobs.check_fact_not_null,
    "check_fact_foreign_keys": jobs.check_fact_foreign_keys,
    "scan_series_catalog": jobs.scan_series_catalog,
    "flatten_all_series": jobs.flatten_all_series,
    "parse_auto_timestamps": jobs.parse_auto_timestamps,
    "replace_invalid_utf8": jobs.replace_invalid_utf8,
    "csv_skip_header_lines": jobs.csv_skip_header_lines,
    "yield_consistency_check": jobs.yield_consistency_check,
    "flag_mix_by_year": jobs.flag_mix_by_year,
    "temperature_anomaly_by_year": jobs.temperature_anomaly_by_year,
    "lagged_index_correlation": jobs.lagged_index_correlation,
    "production_climate_regression": jobs.production_climate_regression,
    "settle_crop_observations": jobs.settle_crop_observations,
    "production_change_by_cause": jobs.production_change_by_cause,
}


def test_every_reference_has_a_job():
    assert set(reference_sql.QUERIES) == set(JOBS)


def _check(spark, source_dir, name):
    df = JOBS[name](spark, source_dir)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(source_dir, reference_sql.QUERIES[name])
    assert list(df.columns) == cols
    assert diff(rows, expected) == ""


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sf0001(spark, data_dir, name):
    _check(spark, f"{data_dir}/sf0.001", name)


# The odd tables repeat rows and keys and hold NULLs where the promises allow.
ODD = [
    "build_crop_fact", "production_trend", "top_items_by_year", "duplicate_observation_report",
    "number_all_observations", "stage_temperature", "crop_null_profile", "check_dimension_keys",
    "check_fact_foreign_keys", "list_item_name_conflicts", "temperature_by_country_year",
    "scan_series_catalog", "extract_chem_series", "yield_consistency_check", "flag_mix_by_year",
    "temperature_anomaly_by_year", "lagged_index_correlation", "production_climate_regression",
    "settle_crop_observations", "production_change_by_cause",
]


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_odd(spark, data_dir, name):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables beside the scale folders")
    _check(spark, odd, name)
