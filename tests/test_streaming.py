"""Streams stopped mid-flight and restarted from their checkpoint load every file exactly once."""

import time
from collections import Counter

from sheaf.schema import CROP_OBSERVATIONS
from sheaf.sources.csv_files import write_csv
from sheaf.streaming import read_yearly_totals, stage_crop_stream, yearly_totals_stream
from tests import fixture


def test_stop_during_batches_then_resume(spark, tmp_dir):
    rows = spark.createDataFrame(fixture.CROP, CROP_OBSERVATIONS)
    for i in range(4):
        write_csv(rows, f"{tmp_dir}/incoming/f{i}")
    target, checkpoint = f"{tmp_dir}/staged", f"{tmp_dir}/checkpoint"
    running = stage_crop_stream(
        spark, f"{tmp_dir}/incoming/*", target, checkpoint, available_now=False,
        max_files_per_trigger=1,
    )
    time.sleep(2.0)
    running.stop()
    stage_crop_stream(spark, f"{tmp_dir}/incoming/*", target, checkpoint).awaitTermination()
    got = Counter(tuple(r) for r in spark.read.parquet(target).collect())
    want = Counter(tuple(r) for r in rows.collect() for _ in range(4))
    assert got == want


def test_totals_ignore_repeats_of_any_batch(spark, tmp_dir):
    # Made-up rows; the second file repeats one of the first, and the stream is restarted between them.
    columns = "area_code int, year int, element_code int, value double, note string"
    sink, checkpoint = f"{tmp_dir}/totals", f"{tmp_dir}/checkpoint"
    files = [
        [(1, 2000, 51, 5.0, None), (1, 2000, 51, 5.0, "x"), (1, 2001, 51, None, None), (1, 2000, 31, 9.0, None)],
        [(1, 2000, 51, 5.0, None), (1, 1999, 51, 2.0, None), (2, 2000, 51, 1.0, None)],
        [(1, 2001, 51, 4.0, None), (1, 2000, 51, 5.0, "x")],
    ]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, columns).coalesce(1).write.parquet(f"{tmp_dir}/in/{i}")
        stream = spark.readStream.schema(columns).parquet(f"{tmp_dir}/in/*")
        yearly_totals_stream(stream, sink, checkpoint).awaitTermination()
    found = {(r.area_code, r.year): r.total for r in read_yearly_totals(spark, sink).collect()}
    assert found == {(1, 2000): 10.0, (1, 2001): 4.0, (1, 1999): 2.0, (2, 2000): 1.0}


def test_rows_seen_of_a_year_stay_in_few_files(spark, tmp_dir):
    rows = spark.range(2000).selectExpr("1 AS area_code", "2000 AS year", "51 AS element_code", "double(id) AS value")
    rows.write.parquet(f"{tmp_dir}/in")
    stream = spark.readStream.schema(rows.schema).parquet(f"{tmp_dir}/in")
    yearly_totals_stream(stream, f"{tmp_dir}/totals", f"{tmp_dir}/checkpoint").awaitTermination()
    assert read_yearly_totals(spark, f"{tmp_dir}/totals").collect() == [(1, 2000, 1999000.0)]
    seen = spark.read.parquet(f"{tmp_dir}/totals/seen")
    assert seen.count() == 2000 and len(seen.inputFiles()) <= 4
