"""Small inputs with answers worked out by hand."""

import pytest
from pyspark.sql import functions as F

from sheaf.functions.time import iso_to_utc
from sheaf.operators.profile import compare_releases
from sheaf.plans import analytics, jobs
from sheaf.plans.fact import all_areas_fact
from sheaf.sources.csv_lines import CsvField
from sheaf.tables.warehouse import Warehouse

_CROP = "area_code int, item_code int, element_code int, year int, unit string, value double"


def test_every_area_has_its_own_country(spark):
    rows = [(a, 1, 51, y, "tonnes", float(v)) for a in (1, 2) for y, v in ((2000, 1), (2001, 2), (2002, 3))]
    crop = spark.createDataFrame([*rows, (3, 1, 31, 2000, "ha", 1.0)], _CROP)
    temps = spark.createDataFrame(
        [(f"{y}-01-01", t, 0.1, c) for c, ts in (("Up", (1.0, 2.0, 3.0)), ("Down", (3.0, 2.0, 1.0)))
         for y, t in zip((2000, 2001, 2002), ts)],
        "dt string, average_temperature double, average_temperature_uncertainty double, country string",
    ).withColumn("dt", F.to_date("dt"))
    countries = spark.createDataFrame([(1, "Up"), (2, "Down"), (9, "Up")], "area_code long, country string")
    found = analytics.area_temperature_correlation(crop, temps, countries).collect()
    assert {r.area_code: (r.corr_temperature and round(r.corr_temperature, 9), r.n_years) for r in found} == {
        1: (1.0, 3), 2: (-1.0, 3), 3: (None, 0)
    }


def test_repeated_index_year_counts_once_for_temperature(spark):
    fact = spark.createDataFrame([(1, 1, 51, y, "t", float(y % 7)) for y in range(2000, 2005)], _CROP)
    temps = spark.createDataFrame([(y, float(y)) for y in range(2000, 2005)], "year int, average_temperature double")
    index = spark.createDataFrame([(y, 1.0 * y) for y in (2000, 2000, 2001)], "year int, value double")
    row = analytics.production_correlation(fact, temps, index).first()
    assert (row.n_temperature, row.n_index) == (5, 2)


def test_yield_without_production_is_inconsistent(spark):
    values = [(31, "ha", 10.0), (41, "kg/ha", 50.0), (51, "tonnes", 0.0)]
    crop = spark.createDataFrame([(1, 1, e, 2000, u, v) for e, u, v in values], _CROP)
    row = analytics.yield_consistency(crop).first()
    assert (row.reported_yield, row.implied_yield, row.rel_diff) == (50.0, 0.0, None)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2020-01-02T10:00:00+05:00", "2020-01-02 05:00:00"),
        ("2020-01-02T10:00z", "2020-01-02 10:00:00"),
        ("2020-01-02T10:00:00+5:00", None),
        ("2020-01-02T10:00:00 PST", None),
        ("2020-01-02T10:00:00 Europe/Paris", None),
        ("T10:00Z", None),
    ],
)
def test_times(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(iso_to_utc("t").cast("string").alias("t")).first()
    assert row.t == expected


def test_numbers_are_plain(spark):
    field = CsvField("x", "double")
    rows = spark.createDataFrame([("12.5d",), ("-1.5e3",), (".5",), ("NaN",)], "t string")
    assert [r[0] for r in rows.select(field.convert(F.col("t"))).collect()] == [None, -1500.0, 0.5, None]


def test_existing_tables_keep_their_rows(spark, data_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS kept_star")
    spark.sql("CREATE TABLE kept_star.item USING parquet AS SELECT 1 AS own")
    found = {r.table_name: (r.n_columns, r.n_rows) for r in jobs.create_and_scan_tables(spark, data_dir, "kept_star").collect()}
    assert found.pop("item") == (1, 1) and len(found) == 9 and all(n == 0 for _, n in found.values())


def test_publishes_in_between_are_kept(spark, tmp_dir, monkeypatch):
    first, second = Warehouse(spark, tmp_dir), Warehouse(spark, tmp_dir)
    first.publish({"t": "old", "u": "old"})
    read = Warehouse._manifest_at

    def slow(self, seq):
        found = read(self, seq)
        monkeypatch.setattr(Warehouse, "_manifest_at", read)
        second.publish({"t": "new"})
        return found

    monkeypatch.setattr(Warehouse, "_manifest_at", slow)
    first.publish({"u": "new"})
    assert first.published() == {"t": "new", "u": "new"}


def test_releases(spark):
    old = spark.createDataFrame([(1, 2.0), (1, 1.0), (1, 1.0), (2, None), (3, 5.0), (4, None)], "k int, v double")
    new = spark.createDataFrame([(1, 1.0), (1, 2.0), (2, None), (2, 3.0), (5, None)], "k int, v double")
    found = {r.k: (r.change, r.old_values, r.new_values) for r in compare_releases(old, new, ["k"], "v").collect()}
    assert found == {
        2: ("changed", [None], [3.0, None]), 3: ("removed", [5.0], []), 4: ("removed", [None], []), 5: ("added", [], [None])
    }


def test_fact_of_all_areas(spark):
    schema = "area_code int, item_code int, element_code int, year int, value double, flag_code string, note string"
    crop = spark.createDataFrame(
        [(2, 1, 51, 2000, 1.0, None, None), (2, 1, 51, 2000, 1.0, None, None), (2, 1, 51, 2000, 1.0, None, "n"),
         (1, 1, 51, 2001, 2.0, "F", None)], schema)
    temps = spark.createDataFrame([(7, "Up", 2000), (8, "Up", 2001)], "temperature_id long, country string, year int")
    index = spark.createDataFrame([(3, 2001)], "production_id long, year int")
    countries = spark.createDataFrame([(2, "Up"), (9, None)], "area_code long, country string")
    found = all_areas_fact(crop, temps, index, countries).orderBy("crop_production_id").collect()
    assert [(r[0], r.area_code, r.chem_production_id, r.temperature_id) for r in found] == [
        (0, 1, 3, None), (1, 2, None, 7), (2, 2, None, 7)
    ]
