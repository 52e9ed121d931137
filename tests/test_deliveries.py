"""Deliveries merged into the fact and withdrawn, and flag definitions that change."""

import pytest
from pyspark.sql import functions as F

from sheaf.plans import jobs
from sheaf.plans.fact import fact_observations, merge_delivery, withdraw_delivery
from sheaf.plans.flag_history import current_flags, flag_history
from sheaf.schema import RAW_LINES
from sheaf.tables.warehouse import PublishConflict, Warehouse


def test_a_withdrawn_delivery_leaves_the_rows_of_others(spark, data_dir, tmp_dir):
    source = f"{data_dir}/sf0.001"
    crop = jobs.read_raw(spark, source, "crop_observations")
    yearly = jobs.build_temperature_dim(spark, source), jobs.build_chem_index_dim(spark, source)
    warehouse = Warehouse(spark, tmp_dir)
    parts = {"a": "year <= 2000", "b": "year BETWEEN 1995 AND 2010", "c": "year >= 2005"}

    def rows(fact, with_key=True):
        return sorted(map(str, (fact if with_key else fact.drop("crop_production_id")).collect()))

    def expected(where):
        return rows(fact_observations(crop.where(where), *yearly).drop("note").select(*fact.columns[1:]))

    for name, years in parts.items():
        fact = merge_delivery(warehouse, fact_observations(crop.where(years), *yearly), name)
    merged = set(rows(fact))
    assert rows(fact, False) == expected("true")

    left = withdraw_delivery(warehouse, "b")
    assert rows(left, False) == expected("year <= 2000 OR year >= 2005") and set(rows(left)) < merged
    release = warehouse._list_manifests()
    assert rows(withdraw_delivery(warehouse, "b")) == rows(withdraw_delivery(warehouse, "never")) == rows(left)
    assert warehouse._list_manifests() == release

    # The newest rows go, and their keys aren't given again.
    withdraw_delivery(warehouse, "c")
    again = merge_delivery(warehouse, fact_observations(crop.where(parts["c"]), *yearly), "c")
    highest = fact.agg(F.max("crop_production_id")).first()[0]
    assert again.where("year >= 2005").agg(F.min("crop_production_id")).first()[0] == highest + 1
    withdraw_delivery(warehouse, "a")
    assert withdraw_delivery(warehouse, "c").count() == 0
    assert merge_delivery(warehouse, fact_observations(crop.where("year = 1999"), *yearly)).count() > 0


def test_a_withdrawal_that_meets_a_merge_changes_nothing(spark, tmp_dir, monkeypatch):
    columns = "item_code INT, element_code INT, year INT, value DOUBLE, flag_code STRING, note STRING, " \
        "chem_production_id BIGINT, temperature_id BIGINT"
    rows = [(1, 51, year, 1.0, "A", None, None, None) for year in range(2000, 2004)]
    warehouse = Warehouse(spark, tmp_dir)
    merge_delivery(warehouse, spark.createDataFrame(rows[:2], columns), "a")
    write = warehouse.write

    def slow(*args):
        monkeypatch.setattr(warehouse, "write", write)
        merge_delivery(Warehouse(spark, tmp_dir), spark.createDataFrame(rows[1:], columns), "b")
        return write(*args)

    monkeypatch.setattr(warehouse, "write", slow)
    with pytest.raises(PublishConflict):
        withdraw_delivery(warehouse, "a")
    assert warehouse.read("crop_production_noted").count() == 4
    assert sorted(r.year for r in withdraw_delivery(warehouse, "a").collect()) == [2001, 2002, 2003]


def _lines(spark, files):
    rows = [(name, i, text.encode()) for name, lines in files.items() for i, text in enumerate(["Flag,Flags", *lines], 1)]
    return spark.createDataFrame(rows, RAW_LINES)


def test_flag_versions(spark):
    first = {"b.csv": ["A,old", "A,one", ",official", "f,small"]}
    # Names sort before the first file's, yet they come later; the last one only has a header.
    later = {"a1.csv": ["A,one", ",official", "F,large"], "a2.csv": ["A,two", "f,"], "a3.csv": ["A,one", "f,"], "a4.csv": []}
    history = flag_history(_lines(spark, later), flag_history(_lines(spark, first)))
    expected = {
        ("A", 1, "one", "b.csv", "a2.csv"), ("A", 2, "two", "a2.csv", "a3.csv"), ("A", 3, "one", "a3.csv", None),
        (None, 1, "official", "b.csv", None), ("F", 1, "large", "a1.csv", None),
        ("f", 1, "small", "b.csv", "a2.csv"), ("f", 2, None, "a2.csv", None),
    }
    assert {tuple(r) for r in history.collect()} == expected and history.count() == len(expected)
    last = flag_history(_lines(spark, {"0.csv": ["A,three", "F,large"]}), history)
    new = {("A", 3, "one", "a3.csv", "0.csv"), ("A", 4, "three", "0.csv", None)}
    assert {tuple(r) for r in last.collect()} == expected - {("A", 3, "one", "a3.csv", None)} | new
    assert {tuple(r) for r in current_flags(last).collect()} == {
        ("A", "three"), (None, "official"), ("F", "large"), ("f", None)
    }


def test_flag_dimension_follows_the_history(spark, data_dir):
    history = jobs.track_flag_definitions(spark, f"{data_dir}/sf0.001")
    stored = jobs.shared_warehouse(spark).read("flag")
    assert stored.count() == history.select("flag_code").distinct().count()
    assert stored.exceptAll(current_flags(history)).isEmpty()
