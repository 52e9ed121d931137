"""Source files: a refresh from them, invalid bytes, stopped runs, overlapping deliveries, late files."""

import os

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from sheaf.plans.fact import fact_observations, merge_delivery
from sheaf.plans.refresh import StopAfter, file_inputs, refresh_star_schema
from sheaf.plans.staging import stage_crop_files
from sheaf.schema import CROP_OBSERVATIONS, SPECS, struct
from sheaf.sources.csv_files import read_csv_files, write_csv
from sheaf.sources.text_files import read_lines
from sheaf.streaming import stage_flag_stream
from sheaf.tables.layout import pruning_report, write_sorted
from sheaf.tables.warehouse import PublishConflict, Warehouse
from tests import fixture


def _write(path: str, content: bytes) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(content)
    return path


def _sources(spark, folder: str) -> dict[str, str]:
    write_csv(spark.createDataFrame(fixture.CROP, CROP_OBSERVATIONS), f"{folder}/crop")
    return {
        "temperature": _write(f"{folder}/temperature/a.csv", fixture.TEMPERATURE.encode() + b"\n"),
        "flags": _write(f"{folder}/flags/a.csv", fixture.FLAGS.encode() + b"\n"),
        "crop": f"{folder}/crop",
        "series": _write(f"{folder}/series/a.jsonl", "\n".join(fixture.SERIES).encode() + b"\n"),
    }


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_refresh_from_files_equals_refresh_from_tables(spark, tmp_dir):
    files, tables = Warehouse(spark, f"{tmp_dir}/files"), Warehouse(spark, f"{tmp_dir}/tables")
    paths = _sources(spark, f"{tmp_dir}/in")
    report = refresh_star_schema(spark, files, file_inputs(spark, **paths), fixture.PARAMS)
    assert _rows(report) == _rows(refresh_star_schema(spark, tables, fixture.raw_inputs(spark), fixture.PARAMS))
    assert all(_rows(files.read(t)) == _rows(tables.read(t)) for t in tables.published())

    # One bad line in any file stops the next refresh; readers keep the tables, and no folder is left.
    bad = {
        "temperature": b"date,temp,uncertainty,country\n1961-01-01,warm,0.25,United States\n",
        "flags": b"flag,description\nA,Reported,twice\n",
        "crop": b"h\n1,Mexico,30\n",
        "series": b'{"series_id": \n',
    }
    before, runs = files.published(), os.listdir(f"{tmp_dir}/files/runs")
    for source, content in bad.items():
        broken = paths | {source: _write(f"{tmp_dir}/bad/{source}", content)}
        with pytest.raises(Exception):
            refresh_star_schema(spark, files, file_inputs(spark, **broken), fixture.PARAMS)
    assert files.published() == before and os.listdir(f"{tmp_dir}/files/runs") == runs


def test_stopped_run_leaves_no_folder(spark, tmp_dir):
    warehouse = Warehouse(spark, f"{tmp_dir}/wh")
    with pytest.raises(StopAfter):
        refresh_star_schema(spark, warehouse, fixture.raw_inputs(spark), fixture.PARAMS, stop_after="staging")
    assert os.listdir(f"{tmp_dir}/wh/runs") == []


def test_invalid_bytes_in_files_become_question_marks(spark, tmp_dir):
    # Deliberately corrupted text, made up for the test; the last name holds a real U+FFFD.
    _write(f"{tmp_dir}/one/a.csv", "id,name\n1,Maté\n".encode() + b'2,Mat\xe9\n3,"a\n\xff"\n4,\xef\xbf\xbd\n')
    schema = struct("id INT, name STRING")
    got = _rows(read_csv_files(spark, f"{tmp_dir}/one", schema, multi_line=True))
    assert got == [(1, "Maté"), (2, "Mat?"), (3, "a\n?"), (4, "�")]
    _write(f"{tmp_dir}/two/a.csv", b"made\nup\n1,Mat\xe9\r\n")
    assert _rows(read_csv_files(spark, f"{tmp_dir}/two", schema, header_lines=2)) == [(1, "Mat?")]
    latin = read_csv_files(spark, f"{tmp_dir}/two", schema, header_lines=2, encoding="ISO-8859-1")
    assert _rows(latin) == [(1, "Maté")]


def test_header_is_skipped_once_per_file_however_it_is_split(spark, tmp_dir):
    for name in ("a", "b"):
        _write(f"{tmp_dir}/in/{name}.csv", b"header\n" + b"".join(b"%06d\n" % i for i in range(5000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    try:
        lines = read_lines(spark, f"{tmp_dir}/in", header_lines=1)
        assert lines.rdd.getNumPartitions() > 4
        got = lines.groupBy("raw").count().collect()
        assert len(got) == 5000 and {r["count"] for r in got} == {2}
        assert lines.where("line_no = 2").select("raw").distinct().first().raw == b"000000"
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_load_tasks_grow_with_the_rows(spark, tmp_dir):
    rows = spark.createDataFrame(fixture.CROP, CROP_OBSERVATIONS).coalesce(1)
    spark.conf.set("spark.sql.files.openCostInBytes", "134217728")
    try:
        tasks = []
        for n, data in enumerate([rows, rows.union(rows).coalesce(1)]):
            write_csv(data, f"{tmp_dir}/{n}", max_rows=1)
            tasks.append(stage_crop_files(spark, f"{tmp_dir}/{n}").rdd.getNumPartitions())
        assert tasks == [11, 22]
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_staged_crop_rows_stay_in_the_task_that_loads_them(spark, tmp_dir):
    rows = spark.createDataFrame(fixture.CROP, CROP_OBSERVATIONS).repartition(3)
    write_csv(rows, f"{tmp_dir}/csv", compression="gzip")
    assert all(f.endswith((".csv.gz", "_SUCCESS", ".crc")) for f in os.listdir(f"{tmp_dir}/csv"))
    assert _rows(stage_crop_files(spark, f"{tmp_dir}/csv")) == _rows(rows)

    Warehouse(spark, tmp_dir).write_spec("run", SPECS["stage_crop_production"], rows)
    stored = spark.read.parquet(f"{tmp_dir}/runs/run/stage_crop_production")
    files = [spark.read.parquet(f).collect() for f in stored.inputFiles()]
    assert all([r.year for r in rows] == sorted(r.year for r in rows) for rows in files)
    parts = rows.rdd.glom().collect()
    assert sorted(sorted(map(repr, f)) for f in files) == sorted(sorted(map(repr, p)) for p in parts if p)


def test_folders_are_written_at_once_without_sorting(spark, tmp_dir):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    allowed = F.udf(lambda _: TaskContext.get().getLocalProperty(setting))
    rows = spark.range(60).select("id", (F.col("id") % 6).alias("part"), allowed("id").alias("open"))
    write_csv(rows, f"{tmp_dir}/t", partition_by=["part"])
    found = spark.read.csv(f"{tmp_dir}/t", header=True, inferSchema=True).collect()
    assert {(r.id, r.part) for r in found} == {(i, i % 6) for i in range(60)} and len(found) == 60
    assert all(r.open >= 6 for r in found) and spark.conf.get(setting) == before


def test_merged_delivery_keeps_known_keys(spark, tmp_dir):
    warehouse = Warehouse(spark, f"{tmp_dir}/wh")
    temperature = spark.createDataFrame([(7, 1961)], "temperature_id BIGINT, year INT")
    index = spark.createDataFrame([(5, 1962)], "production_id BIGINT, year INT")

    def deliver(rows):
        crop = spark.createDataFrame(rows, CROP_OBSERVATIONS)
        return merge_delivery(warehouse, fact_observations(crop, temperature, index, "United States of America"))

    assert deliver([]).count() == 0
    first = _rows(deliver(fixture.CROP[:4]))
    assert [r[:5] for r in first] == [(0, 10, 1, 1961, 100.0), (1, 10, 1, 1962, 150.0), (2, 10, 1, 1964, 120.0)]
    # Two known rows, a repeat, and two new ones that differ in their note alone.
    merged = _rows(deliver(fixture.CROP[1:3] + fixture.CROP[8:10] + fixture.CROP[8:9]))
    assert merged == first + [(i, 10, 2, 1961, 900.0, "A", None, 7) for i in (3, 4)]
    assert _rows(deliver(fixture.CROP[8:10])) == merged

    folders = warehouse.published()["crop_production_noted"]
    with pytest.raises(PublishConflict):
        warehouse.publish_added("crop_production_noted", "elsewhere", folders[:1])
    assert warehouse.published()["crop_production_noted"] == folders


def test_pruning_report(spark, tmp_dir):
    write_sorted(spark.range(100).selectExpr("CAST(id AS INT) AS year"), f"{tmp_dir}/t", ["year"])
    stored = spark.read.parquet(f"{tmp_dir}/t")
    row = pruning_report(stored, "year", 3, 5).first()
    assert (row.n_rows, row.n_matching_rows, row.first_year, row.last_year) == (100, 3, 3, 5)
    assert 3 <= row.n_rows_read <= 100 and row.n_files_read <= row.n_files
    outside = pruning_report(stored, "year", 100, 200).first()
    assert (outside.n_files_read, outside.n_row_groups_read, outside.n_rows_read, outside.n_matching_rows) == (0,) * 4
    every = pruning_report(stored, "year", 0, 99).first()
    assert every.n_files_read == every.n_files and every.n_rows_read == every.n_matching_rows == 100


def test_late_flag_file_adds_its_rows(spark, tmp_dir):
    def arrive(name, text):
        fixture.lines(spark, text, name).write.parquet(f"{tmp_dir}/in/{name}")
        stage_flag_stream(spark, f"{tmp_dir}/in/*", f"{tmp_dir}/out", f"{tmp_dir}/cp").awaitTermination()
        return _rows(spark.read.parquet(f"{tmp_dir}/out"))

    assert arrive("a", "flag,description\nA,Reported") == [("A", "Reported")]
    assert arrive("b", "flag,description") == [("A", "Reported")]
    assert arrive("c", "flag,description\nA,Revised\nA,Reported") == [
        ("A", "Reported"), ("A", "Reported"), ("A", "Revised")]


def test_large_file_with_quoted_line_breaks_is_read_by_many_tasks(spark, tmp_dir):
    lines = ['"a\nheader","n",note']
    for i in range(6000):
        note = ('"He said ""no""\n\n, then\r\nleft"', "plain", '"one, two"', "é" * (i % 7), f'"{"x" * 40}\n"')[i % 5]
        lines.append(f"{i},{i / 8},{note}")
    # One record longer than a block.
    lines.insert(3000, '-1,0.5,"' + "long\n" * 9000 + '"')
    path = _write(f"{tmp_dir}/big.csv", "\n".join(lines).encode() + b"\n\n")
    schema = struct("id INT, v DOUBLE, note STRING")
    whole = read_csv_files(spark, path, schema, multi_line=True)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        split = read_csv_files(spark, path, schema, multi_line=True, split_bytes=16_000)
        assert split.rdd.getNumPartitions() > 8
        assert _rows(split) == _rows(whole) and split.count() == 6001
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("text", ["12.5d", "0x1p3", "NaN", "1,5"])
def test_only_plain_numbers_load(spark, tmp_dir, text):
    path = _write(f"{tmp_dir}/n.csv", f'v,w\n1.5e3,x\n"{text}",y\n'.encode())
    with pytest.raises(Exception, match="not a number"):
        read_csv_files(spark, path, struct("v DOUBLE, w STRING")).collect()
