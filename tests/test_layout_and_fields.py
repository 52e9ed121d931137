"""Clustered storage, schemas found in JSON Lines, and refreshes of what changed."""

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from sheaf.operators.profile import rows_fingerprint
from sheaf.plans import jobs, refresh
from sheaf.plans.refresh import refresh_star_schema
from sheaf.sources.json_fields import infer_fields, read_with_fields
from sheaf.tables.layout import bucket_count, search_report, write_clustered, write_sorted
from sheaf.tables.warehouse import Warehouse


def test_either_search_reads_a_part_of_a_clustered_table(spark, tmp_dir):
    rows = spark.range(40_000).select(
        F.pmod(F.xxhash64("id"), F.lit(50)).cast("int").alias("a"),
        F.when(F.col("id") % 500 > 0, F.pmod(F.xxhash64("id", "id"), F.lit(60))).cast("int").alias("b"),
        "id",
    )
    write_clustered(rows, f"{tmp_dir}/t", ["a", "b"])
    stored = spark.read.parquet(f"{tmp_dir}/t")
    assert rows_fingerprint(stored.select(rows.columns)) == rows_fingerprint(rows)
    files = stored.groupBy(F.col("_metadata.file_path")).agg(
        *[f(c).alias(f"{f.__name__}_{c}") for c in "ab" for f in (F.min, F.max)], F.count(F.lit(1)).alias("n")
    ).collect()
    found = [r for r in search_report(stored, ["a", "b"]).collect() if r.search_value is not None]
    assert len(found) == 110
    for r in found:
        read = sum(f.n for f in files if f[f"min_{r.searched_by}"] <= r.search_value <= f[f"max_{r.searched_by}"])
        assert r.n_matching_rows <= r.n_rows_read == read and r.n_rows == 40_000
    for column in "ab":
        own = [r.n_rows_read for r in found if r.searched_by == column]
        assert sum(own) / len(own) < 40_000 / 3


def test_a_large_table_is_sorted_by_more_tasks(spark, tmp_dir):
    rows = spark.range(3000).selectExpr("int(id % 50) AS year", "id")
    write_sorted(rows, f"{tmp_dir}/t", ["year"], split_by=["id"], n_rows=20_000_000)
    stored = spark.read.parquet(f"{tmp_dir}/t")
    assert rows_fingerprint(stored) == rows_fingerprint(rows)
    spans = stored.groupBy(F.col("_metadata.file_path")).agg(F.min("year").alias("low"), F.max("year").alias("high"))
    spans = sorted((r.low, r.high) for r in spans.collect())
    # The session shuffles to 8 tasks unless more are needed.
    assert len(spans) > 8
    assert all(high <= low for (_, high), (low, _) in zip(spans, spans[1:]))


def test_fields_of_json_lines(spark):
    records = [
        {"id": 1, "n": 2, "list": [[1, "x"], []], "o": {"p": True}, "mixed": 1, "none": None},
        {"id": 2**70, "n": 2.5, "list": None, "o": {"p": None, "q": "z"}, "mixed": "1", "N": "upper"},
    ]
    lines = spark.createDataFrame([(json.dumps(r),) for r in records], "line string").repartition(2)
    fields = infer_fields(lines)
    assert {r.path: (r.type, r.n_values, r.n_null) for r in fields.collect()} == {
        "id": ("double", 2, 0), "n": ("double", 2, 0), "N": ("string", 1, 0), "list": ("array", 2, 1),
        "list[]": ("array", 2, 0), "list[][]": ("string", 2, 0), "o": ("object", 2, 0), "o.p": ("boolean", 2, 1),
        "o.q": ("string", 1, 0), "mixed": ("string", 2, 0), "none": ("string", 1, 1),
    }
    first, second = sorted(read_with_fields(lines, fields).collect(), key=lambda r: r.id)
    assert (first["n_2"], first.list, first.o.p, first.mixed, first.none) == (2.0, [["1", "x"], []], True, "1", None)
    assert (second["N"], second["n_2"], second.o.q, second.list) == ("upper", 2.5, "z", None)
    for bad in ("[1]", "{", '{"a": NaN}', None):
        with pytest.raises(Exception):
            infer_fields(spark.createDataFrame([(bad,)], "line string")).collect()


def test_unchanged_sources_write_nothing(spark, data_dir, tmp_dir, monkeypatch):
    raw = jobs.raw_inputs(spark, f"{data_dir}/sf0.001")
    warehouse = Warehouse(spark, tmp_dir)
    report = refresh_star_schema(spark, warehouse, raw, only_changed=True).collect()
    before = warehouse.published()
    shuffled = replace(raw, crop_rows=raw.crop_rows.repartition(5), flag_lines=raw.flag_lines.orderBy(F.rand(1)))
    assert refresh_star_schema(spark, warehouse, shuffled, only_changed=True).collect() == report
    assert warehouse.published() == before
    with monkeypatch.context() as patch:
        patch.setattr(refresh, "crop_fact", None)  # Not even begun.
        assert refresh_star_schema(spark, warehouse, raw, only_changed=True).collect() == report
    more = replace(raw, crop_rows=raw.crop_rows.unionByName(raw.crop_rows.limit(1)))
    refresh_star_schema(spark, warehouse, more, only_changed=True)
    changed = {name for name, path in warehouse.published().items() if path != before[name]}
    assert changed == {"stage_crop_production", "item", "element", "crop_production"}


def test_buckets_follow_the_size(spark, data_dir, monkeypatch):
    assert [bucket_count(n) for n in (0, 64_000_000, 64_000_001, 10**11)] == [16, 16, 32, 32768]
    monkeypatch.setattr(jobs, "bucket_count", lambda n: bucket_count(n, rows_each=n // 20, least=1))
    fact = jobs.write_fact_bucketed_by_item(spark, f"{data_dir}/sf0.001")
    by_item = fact.groupBy("item_code").count()
    assert "Exchange" not in by_item._jdf.queryExecution().executedPlan().toString()
    assert by_item.rdd.getNumPartitions() == 32
