"""The full refresh and the analyses on the hand-made fixture, against hand-computed answers."""

import datetime as dt

import pytest

from sheaf.plans import analytics
from sheaf.plans.refresh import refresh_star_schema
from sheaf.tables.warehouse import Warehouse
from tests import fixture


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    import tempfile

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    warehouse = Warehouse(spark, f"{root}/warehouse")
    report = refresh_star_schema(spark, warehouse, fixture.raw_inputs(spark), fixture.PARAMS)
    return warehouse, report.collect()


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_staging_counts(refreshed):
    _, report = refreshed
    counts = {r["table_name"]: r["n_rows"] for r in report if r["check_name"] == "row_count"}
    assert counts["stage_temperature"] == 10
    assert counts["stage_crop_production"] == 11
    assert counts["stage_flag"] == 4
    assert counts["stage_agri_chemical"] == 5


def test_temperature(refreshed):
    warehouse, _ = refreshed
    assert _rows(warehouse.read("temperature"), "temperature_id", "year", "average_temperature",
                 "average_temperature_uncertainty") == [
        (0, 1961, 9.0, 0.75), (1, 1962, 22.0, 0.5), (2, 1963, None, None), (3, 1964, 12.0, 0.5)]


def test_chem_index(refreshed):
    warehouse, _ = refreshed
    rows = warehouse.read("agri_chem_prod_index").collect()
    got = sorted((r["production_id"], r["year"], r["value"]) for r in rows)
    assert got == [(0, 1962, 100.0), (1, 1963, None), (2, 1964, 110.0), (3, 1965, 120.0)]
    assert {r["units"] for r in rows} == {"Index"}
    assert {r["last_historical_period"] for r in rows} == {1964}
    assert {r["last_updated"] for r in rows} == {dt.datetime(2020, 6, 9, 16, 30)}


def test_small_dimensions(refreshed):
    warehouse, _ = refreshed
    assert _rows(warehouse.read("item"), "item_code", "item_name") == [
        (10, "Maize"), (20, "Rice, paddy"), (30, "Agave")]
    assert _rows(warehouse.read("element"), "element_code", "element_name", "unit") == [
        (1, "Production", "tonnes"), (2, "Area harvested", "ha")]
    assert _rows(warehouse.read("flag"), "flag_code", "flag_description") == [
        ("A", "Reported"), ("F", 'Estimated, "rough"'), ("M", "Missing")]


def test_fact(refreshed):
    warehouse, _ = refreshed
    got = _rows(warehouse.read("crop_production"), "crop_production_id", "item_code",
                "element_code", "year", "value", "flag_code", "chem_production_id",
                "temperature_id")
    assert got == [
        (0, 10, 1, 1961, 100.0, "A", None, 0), (1, 10, 2, 1961, 900.0, "A", None, 0),
        (2, 10, 2, 1961, 900.0, "A", None, 0), (3, 20, 1, 1961, 50.0, "F", None, 0),
        (4, 10, 1, 1962, 150.0, "A", 0, 1), (5, 20, 1, 1962, 200.0, "F", 0, 1),
        (6, 20, 1, 1963, None, "M", 1, 2), (7, 10, 1, 1964, 120.0, "A", 2, 3),
        (8, 10, 1, 1965, 130.0, "A", 3, None)]


def test_report_passes(refreshed):
    _, report = refreshed
    failed = [(r["table_name"], r["check_name"]) for r in report if not r["passed"]]
    assert failed == []
    assert len(report) == 4 + 5 + 1 + 6 + 4 + 5


def test_analyses(refreshed):
    warehouse, _ = refreshed
    fact = warehouse.read("crop_production")
    item = warehouse.read("item")
    temperature = warehouse.read("temperature")
    index = warehouse.read("agri_chem_prod_index")

    trend = _rows(analytics.production_trend(fact, 1), "year", "total")
    assert trend == [(1961, 150.0), (1962, 350.0), (1963, None), (1964, 120.0), (1965, 130.0)]

    top = _rows(analytics.top_items(fact, item, 1, 10), "item_code", "total")
    assert top == [(10, 500.0), (20, 250.0)]

    leaders = analytics.top_items_by_year(fact, item, 1, 5).where("rank = 1")
    assert _rows(leaders, "year", "item_code") == [(1961, 10), (1962, 20), (1964, 10), (1965, 10)]

    corr = analytics.production_correlation(fact, temperature, index, 1).first()
    assert corr["corr_temperature"] == pytest.approx(0.941936, abs=1e-6)
    assert corr["corr_index"] == pytest.approx(-0.846154, abs=1e-6)
    assert corr["n_temperature"] == 3 and corr["n_index"] == 3


def test_second_refresh_changes_nothing(spark, refreshed):
    warehouse, report = refreshed
    before = {n: sorted(map(tuple, warehouse.read(n).collect())) for n in ("crop_production", "temperature")}
    again = refresh_star_schema(spark, warehouse, fixture.raw_inputs(spark), fixture.PARAMS).collect()
    after = {n: sorted(map(tuple, warehouse.read(n).collect())) for n in ("crop_production", "temperature")}
    assert before == after
    assert sorted(map(tuple, again)) == sorted(map(tuple, report))


def test_catalog_tables_follow_the_refresh(spark):
    import tempfile

    from sheaf.schema import ALL_TABLES
    from sheaf.tables.catalog import create_tables, scan_tables

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names = create_tables(spark, "golden_catalog", f"{root}/catalog", ALL_TABLES)
    assert {r.n_rows for r in scan_tables(spark, "golden_catalog", names).collect()} == {0}
    warehouse = Warehouse(spark, f"{root}/warehouse")
    report = refresh_star_schema(
        spark, warehouse, fixture.raw_inputs(spark), fixture.PARAMS, database="golden_catalog"
    ).collect()
    gates = {r.table_name: r.n_rows for r in report if r.check_name == "row_count"}
    scanned = {r.table_name: r.n_rows for r in scan_tables(spark, "golden_catalog", names).collect()}
    assert scanned == gates
