"""Publishing keeps readers on old or new rows only, and lookups respect their size limit."""

import pytest

from sheaf.operators.joins import lookup_join
from sheaf.operators.quality import QualityGateError, gate, row_count
from sheaf.tables.catalog import publish_overwrite
from sheaf.tables.warehouse import PublishConflict, Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_broadcasts_only_under_the_limit(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = spark.range(1000).selectExpr("id % 10 AS k", "id AS v")
        dim = spark.range(10).selectExpr("id AS k", "id * 2 AS w")
        assert "BroadcastHashJoin" in _plan(lookup_join(fact, dim, "k", max_bytes=10_000))
        assert "BroadcastHashJoin" not in _plan(lookup_join(fact, dim, "k", max_bytes=9))
        assert lookup_join(fact, dim, "k", max_bytes=9).count() == 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_refused_overwrite_keeps_old_rows(spark, tmp_dir):
    spark.range(5).selectExpr("CAST(id AS INT) AS a").write.format("parquet").option(
        "path", f"{tmp_dir}/t/v-initial").saveAsTable("publish_refused")
    empty = spark.range(0).selectExpr("CAST(id AS INT) AS a")

    def non_empty(written):
        gate(spark, row_count("publish_refused", written))

    with pytest.raises(QualityGateError):
        publish_overwrite(spark, "publish_refused", empty, check=non_empty)
    assert spark.table("publish_refused").count() == 5
    publish_overwrite(spark, "publish_refused", spark.range(7).selectExpr("CAST(id AS INT) AS a"),
                      check=non_empty)
    assert spark.table("publish_refused").count() == 7


def test_unpublished_run_is_invisible_and_manifests_do_not_collide(spark, tmp_dir):
    warehouse = Warehouse(spark, f"{tmp_dir}/wh")
    first = warehouse.new_run()
    warehouse.publish({"t": warehouse.write(first, "t", spark.range(3))})
    second = warehouse.new_run()
    warehouse.write(second, "t", spark.range(10))  # written, never published
    assert warehouse.read("t").count() == 3
    other = Warehouse(spark, f"{tmp_dir}/wh")
    seq = other.publish({"t": warehouse.run_path(second, "t")})
    with pytest.raises(PublishConflict):
        warehouse._create_text(f"{tmp_dir}/wh/_published/{seq:012d}.json", "{}")
    assert warehouse.read("t").count() == 10


def test_load_table_append_overwrite_and_count_check(spark, tmp_dir):
    from sheaf.operators.quality import QualityGateError
    from sheaf.schema import ITEM
    from sheaf.tables.catalog import check_row_counts, create_tables, load_table

    create_tables(spark, "load_db", f"{tmp_dir}/cat", [ITEM])
    with pytest.raises(QualityGateError):
        check_row_counts(spark, ["load_db.item"])
    rows = spark.createDataFrame([("Maize", 10), ("Rice", 20)], "item_name STRING, item_code INT")
    load_table(spark, "load_db.item", rows)
    load_table(spark, "load_db.item", rows)
    assert spark.table("load_db.item").count() == 4
    assert {tuple(r) for r in spark.table("load_db.item").collect()} == {(10, "Maize"), (20, "Rice")}
    load_table(spark, "load_db.item", spark.sql("SELECT 30 AS item_code, 'Agave' AS item_name"), overwrite=True)
    assert [tuple(r) for r in spark.table("load_db.item").collect()] == [(30, "Agave")]
    assert check_row_counts(spark, ["load_db.item"]).first().n_rows == 1


def test_stage_csv_files_loads_and_survives_a_bad_file(spark, tmp_dir):
    import os

    from sheaf.schema import STAGE_FLAG
    from sheaf.tables.catalog import stage_csv_files

    os.makedirs(f"{tmp_dir}/good")
    with open(f"{tmp_dir}/good/flags.csv", "w") as f:
        f.write('flag,description\nA,Reported\nF,"Estimated, ""rough"""\n')
    table = stage_csv_files(spark, "stage_db", f"{tmp_dir}/cat", STAGE_FLAG, f"{tmp_dir}/good")
    assert sorted(map(tuple, table.collect())) == [("A", "Reported"), ("F", 'Estimated, "rough"')]
    stage_csv_files(spark, "stage_db", f"{tmp_dir}/cat", STAGE_FLAG, f"{tmp_dir}/good", overwrite=False)
    assert spark.table("stage_db.stage_flag").count() == 4
    os.makedirs(f"{tmp_dir}/bad")
    with open(f"{tmp_dir}/bad/flags.csv", "w") as f:
        f.write("flag,description\nA,Reported,extra\n")
    with pytest.raises(Exception):
        stage_csv_files(spark, "stage_db", f"{tmp_dir}/cat", STAGE_FLAG, f"{tmp_dir}/bad")
    assert spark.table("stage_db.stage_flag").count() == 4
