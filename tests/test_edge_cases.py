"""Failure and edge cases: every check gets an input that fails it."""

import os

import datetime

import pytest

from sheaf.functions.text import invalid_utf8_bytes, utf8_text
from sheaf.operators.quality import QualityGateError, foreign_keys, gate, not_null, row_count, unique_key
from sheaf.plans import analytics
from sheaf.plans.dimensions import item_dim
from sheaf.plans.fact import append_to_fact, crop_fact
from sheaf.plans.staging import stage_chemical, stage_flags, stage_temperature
from sheaf.schema import CROP_OBSERVATIONS, RAW_JSON_LINES, STAGE_CROP_PRODUCTION, struct
from sheaf.sources.csv_files import read_csv_files
from sheaf.sources.csv_lines import TEMPERATURE_FIELDS, quarantine_lines
from sheaf.tables.warehouse import Warehouse
from tests import fixture


def test_invalid_utf8_bytes_become_question_marks(spark):
    df = fixture.byte_lines(spark, [b"Mat\xe9", b"ok \xc3\xa9", b"\xe3\x80x\xff", b"\xf0\x9f\x98\x80!"])
    got = df.select(utf8_text("raw").alias("t"), invalid_utf8_bytes("raw").alias("n")).collect()
    assert [(r.t, r.n) for r in got] == [("Mat?", 1), ("ok é", 0), ("??x?", 3), ("\U0001F600!", 0)]


def test_latin1_files_read_with_their_encoding(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/csv")
    with open(f"{tmp_dir}/csv/a.csv", "wb") as f:
        f.write(b"name\nMat\xe9\n")
    rows = read_csv_files(spark, f"{tmp_dir}/csv", struct("name STRING"), encoding="ISO-8859-1").collect()
    assert [r.name for r in rows] == ["Maté"]


def test_crlf_and_quoted_country(spark):
    raw = [b"h\r", b'1961-01-01,1.5,,"K\xe3talnupa, ""Upper"""\r']
    df = stage_temperature(fixture.byte_lines(spark, raw)).collect()
    assert [tuple(r) for r in df] == [(datetime.date(1961, 1, 1), 1.5, None, 'K?talnupa, "Upper"')]


@pytest.mark.parametrize(
    "bad_line, reason",
    [(b"1961-01-01,x,0.1,Calvera", "bad_value"), (b"1961-01-01,1.0,Calvera", "field_count"),
     (b"1961-01-01,1.0,0.1,Calvera,extra", "field_count"), (b"1961-13-01,1.0,0.1,Calvera", "bad_value")],
)
def test_malformed_line_fails_load_and_old_table_survives(spark, tmp_dir, bad_line, reason):
    good = fixture.byte_lines(spark, [b"h", b"1961-01-01,1.0,0.1,Calvera"])
    bad = fixture.byte_lines(spark, [b"h", b"1961-01-01,1.0,0.1,Calvera", bad_line])
    warehouse = Warehouse(spark, f"{tmp_dir}/wh")
    run = warehouse.new_run()
    warehouse.publish({"stage_temperature": warehouse.write(run, "stage_temperature", stage_temperature(good))})
    with pytest.raises(Exception, match="malformed CSV line"):
        warehouse.write(warehouse.new_run(), "stage_temperature", stage_temperature(bad))
    assert warehouse.read("stage_temperature").count() == 1
    q = quarantine_lines(bad, TEMPERATURE_FIELDS, "temperature_csv").collect()
    assert [(r.line_no, r.reason) for r in q] == [(3, reason)]


def test_malformed_csv_file_fails(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/crop")
    with open(f"{tmp_dir}/crop/a.csv", "w") as f:
        f.write("h\n1,A,10,I,51,P,2000,2000,t,1.0,F,\nx,A,10,I,51,P,2000,2000,t,1.0,F,\n")
    with pytest.raises(Exception):
        read_csv_files(spark, f"{tmp_dir}/crop", STAGE_CROP_PRODUCTION.schema).collect()


def test_several_header_lines_dropped_per_file(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/h")
    for name in ("a", "b"):
        with open(f"{tmp_dir}/h/{name}.csv", "w") as f:
            f.write("c1\nc2\nc3\n1,x\n2,y\n")
    rows = read_csv_files(spark, f"{tmp_dir}/h", struct("n INT, s STRING"), header_lines=3).collect()
    assert sorted((r.n, r.s) for r in rows) == [(1, "x"), (1, "x"), (2, "y"), (2, "y")]


def test_empty_series_gives_no_rows(spark):
    line = ('{"series_id":"S","name":"Agrochemical Output Index, Annual","last_updated":'
            '"2020-01-01T00:00:00Z","data":[]}')
    lines = spark.createDataFrame([("s.jsonl", 1, line)], RAW_JSON_LINES)
    assert stage_chemical(lines).count() == 0


def test_period_that_is_not_a_year_fails(spark):
    line = '{"series_id":"S","name":"Agrochemical Output Index, Annual","data":[["2020Q1",1.0]]}'
    lines = spark.createDataFrame([("s.jsonl", 1, line)], RAW_JSON_LINES)
    with pytest.raises(Exception, match="period is not a year"):
        stage_chemical(lines).collect()


def test_header_only_table_fails_the_gate(spark):
    flags = stage_flags(fixture.lines(spark, "flag,description", "flags.csv"))
    with pytest.raises(QualityGateError) as err:
        gate(spark, row_count("stage_flag", flags))
    assert err.value.report[0]["n_violations"] == 1


def test_item_code_with_two_names(spark):
    rows = fixture.CROP + [(1, "United States of America", 10, "Maize nes", 1, "Production",
                            1970, 1970, "tonnes", 5.0, "A", None)]
    item = item_dim(spark.createDataFrame(rows, CROP_OBSERVATIONS))
    assert item.count() == 4
    report = unique_key("item", item, ["item_code"]).first()
    assert (report.n_rows, report.n_violations, report.passed) == (4, 2, False)


def test_two_index_rows_for_a_year_repeat_fact_rows(spark):
    crop = spark.createDataFrame(fixture.CROP, CROP_OBSERVATIONS)
    temperature = spark.createDataFrame([(0, 1961, 1.0, 0.1)],
                                        "temperature_id BIGINT, year INT, average_temperature DOUBLE, average_temperature_uncertainty DOUBLE")
    index = spark.createDataFrame([(0, "I", 1962, 1.0, 1964, None), (1, "I", 1962, 2.0, 1964, None)],
                                  "production_id BIGINT, units STRING, year INT, value DOUBLE, last_historical_period INT, last_updated TIMESTAMP_NTZ")
    fact = crop_fact(crop, temperature, index, "United States of America")
    assert fact.where("year = 1962").count() == 4
    check = unique_key("agri_chem_prod_index", index, ["year"], "unique_year").first()
    assert check.n_violations == 2


def test_blank_flag_and_orphans(spark):
    fact = spark.createDataFrame(
        [(0, 10, 1, 1961, 1.0, None, None, None), (1, 10, 1, 1962, 1.0, "Qx", None, None),
         (2, 10, 1, 1963, 1.0, "A", None, None)],
        "crop_production_id BIGINT, item_code INT, element_code INT, year INT, value DOUBLE, flag_code STRING, chem_production_id BIGINT, temperature_id BIGINT")
    nn = {r.check_name: r.n_violations for r in not_null("crop_production", fact, ["flag_code", "item_code"]).collect()}
    assert nn == {"not_null:flag_code": 1, "not_null:item_code": 0}
    flags = spark.createDataFrame([("A", "x")], "flag_code STRING, flag_description STRING")
    fk = foreign_keys("crop_production", fact, [("flag_code", flags, "flag_code")]).first()
    assert (fk.n_rows, fk.n_violations) == (3, 1)


def test_constant_series_correlation_is_null(spark):
    fact = spark.createDataFrame(
        [(i, 10, 51, 1990 + i, float(i), "A", None, None) for i in range(5)],
        "crop_production_id BIGINT, item_code INT, element_code INT, year INT, value DOUBLE, flag_code STRING, chem_production_id BIGINT, temperature_id BIGINT")
    temperature = spark.createDataFrame([(i, 1990 + i, 12.0, 0.1) for i in range(5)],
                                        "temperature_id BIGINT, year INT, average_temperature DOUBLE, average_temperature_uncertainty DOUBLE")
    index = spark.createDataFrame([(0, "I", 1990, 1.0, 2000, None)],
                                  "production_id BIGINT, units STRING, year INT, value DOUBLE, last_historical_period INT, last_updated TIMESTAMP_NTZ")
    row = analytics.production_correlation(fact, temperature, index).first()
    assert row.corr_temperature is None and row.n_temperature == 5
    assert row.corr_index is None and row.n_index == 1
    reg = analytics.production_climate_regression(fact, temperature, index).first()
    assert reg.b1 is None and reg.n_years == 1


def test_reload_overwrite_keeps_ids_and_append_continues(spark, tmp_dir):
    crop = spark.createDataFrame(fixture.CROP, CROP_OBSERVATIONS)
    temperature = spark.createDataFrame([(0, 1961, 1.0, 0.1)],
                                        "temperature_id BIGINT, year INT, average_temperature DOUBLE, average_temperature_uncertainty DOUBLE")
    index = spark.createDataFrame([(0, "I", 1962, 1.0, 1964, None)],
                                  "production_id BIGINT, units STRING, year INT, value DOUBLE, last_historical_period INT, last_updated TIMESTAMP_NTZ")
    first = sorted(map(tuple, crop_fact(crop, temperature, index, "United States of America").collect()))
    second = sorted(map(tuple, crop_fact(crop, temperature, index, "United States of America").collect()))
    assert first == second
    existing = spark.createDataFrame(first, crop_fact(crop, temperature, index, "United States of America").schema)
    batch = existing.drop("crop_production_id")
    appended = append_to_fact(existing, batch).collect()
    assert sorted(r.crop_production_id for r in appended) == list(range(len(first), 2 * len(first)))


def test_auto_timestamps_in_csv_files(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/ts")
    with open(f"{tmp_dir}/ts/a.csv", "w") as f:
        f.write("id,at\n1,2022-03-08T11:45:10-05:00\n2,2015-05-20T06:55:54Z\n3,2016-01-13 11:08:27\n4,\n")
    rows = read_csv_files(
        spark, f"{tmp_dir}/ts", struct("id INT, at TIMESTAMP_NTZ"), timestamp_format="auto"
    ).collect()
    assert sorted((r.id, r.at) for r in rows) == [
        (1, datetime.datetime(2022, 3, 8, 16, 45, 10)), (2, datetime.datetime(2015, 5, 20, 6, 55, 54)),
        (3, datetime.datetime(2016, 1, 13, 11, 8, 27)), (4, None)]


def test_series_files_read_like_line_tables(spark, tmp_dir):
    from sheaf.sources.series import extract_series, parse_series_lines, read_series_files

    os.makedirs(f"{tmp_dir}/jsonl")
    with open(f"{tmp_dir}/jsonl/bulk.jsonl", "w") as f:
        f.write("\n".join(fixture.SERIES) + "\n")
    name = fixture.PARAMS.series_name
    from_files = extract_series(read_series_files(spark, f"{tmp_dir}/jsonl"), name)
    lines = spark.createDataFrame([("s", i + 1, s) for i, s in enumerate(fixture.SERIES)], RAW_JSON_LINES)
    from_lines = extract_series(parse_series_lines(lines), name)
    assert sorted(map(tuple, from_files.collect())) == sorted(map(tuple, from_lines.collect()))
    assert from_files.count() == 5


def test_header_lines_skipped_per_file_in_any_order(spark):
    from sheaf.schema import RAW_LINES
    from sheaf.sources.csv_lines import load_lines

    rows = []
    for name in ("b.csv", "a.csv"):
        lines = [b"header", b"1961-01-01,1.0,0.1,X", b"1961-02-01,2.0,0.1,X", b"1961-03-01,3.0,0.1,X"]
        rows += [(name, i + 1, raw) for i, raw in enumerate(lines)]
    shuffled = spark.createDataFrame(list(reversed(rows)), RAW_LINES).repartition(3)
    one = load_lines(shuffled, TEMPERATURE_FIELDS, skip_lines=1).collect()
    three = load_lines(shuffled, TEMPERATURE_FIELDS, skip_lines=3).collect()
    assert len(one) == 6
    assert sorted(r.average_temperature for r in three) == [3.0, 3.0]
