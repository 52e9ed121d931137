"""Stored tables have exactly the column names and types of their specs, in any session zone."""

import datetime

import pytest

from sheaf.functions.time import iso_to_utc, pattern_to_utc
from sheaf.plans import jobs
from sheaf.schema import SPECS

BUILDS = {
    "stage_temperature": jobs.stage_temperature_lines,
    "stage_flag": jobs.stage_flag_lines,
    "stage_agri_chemical": jobs.extract_chem_series,
    "temperature": jobs.build_temperature_dim,
    "agri_chem_prod_index": jobs.build_chem_index_dim,
    "item": jobs.build_item_dim,
    "element": jobs.build_element_dim,
    "flag": jobs.build_flag_dim,
    "crop_production": jobs.build_crop_fact,
}


def _types(schema):
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


@pytest.mark.parametrize("table", sorted(BUILDS))
def test_stored_table_matches_spec(spark, data_dir, table):
    df = BUILDS[table](spark, f"{data_dir}/sf0.001")
    assert _types(df.schema) == _types(SPECS[table].schema)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_timestamps_do_not_depend_on_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [("2022-03-08T11:45:10-05:00",), ("2016-01-13 11:08:27",), ("not a time",),
             ("2022-03-08T11:45Z",), ("2022-03-08T11:45:10.5+0530",), ("2022-03-08T11:45",)],
            "s STRING",
        ).select(iso_to_utc("s").alias("t"))
        assert df.schema["t"].dataType.simpleString() == "timestamp_ntz"
        assert [r.t for r in df.collect()] == [
            datetime.datetime(2022, 3, 8, 16, 45, 10), datetime.datetime(2016, 1, 13, 11, 8, 27), None,
            datetime.datetime(2022, 3, 8, 11, 45), datetime.datetime(2022, 3, 8, 6, 15, 10, 500000),
            datetime.datetime(2022, 3, 8, 11, 45)]
        patterned = spark.createDataFrame([("08/03/2022 11:45",), ("31/02/2022 00:00",)], "s STRING")
        got = patterned.select(pattern_to_utc("s", "dd/MM/yyyy HH:mm").alias("t"))
        assert got.schema["t"].dataType.simpleString() == "timestamp_ntz"
        assert [r.t for r in got.collect()] == [datetime.datetime(2022, 3, 8, 11, 45), None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
