"""Ids that outlast a rebuild, and releases that expire."""

import pytest
from pyspark.sql import functions as F

from sheaf.operators.keys import with_kept_ids
from sheaf.plans import jobs
from sheaf.plans.rebuild import rebuild_keeping_ids
from sheaf.tables.warehouse import PublishConflict, Warehouse


def test_known_rows_keep_their_ids(spark):
    def rows(*values):
        return spark.createDataFrame(values, "k string, v int")

    def ids(df):
        return sorted((r.k or "", r.v, r.id) for r in df.collect())

    first, known = with_kept_ids(rows(("b", 1), ("b", 2), (None, 5)), "id", ["k"], ["k", "v"])
    assert ids(first) == [("", 5, 2), ("b", 1, 0), ("b", 2, 1)]
    # b keeps one row and its first id; a is new, though it sorts first; the NULL key is known.
    second, more = with_kept_ids(rows(("a", 9), ("b", 7), (None, 6)), "id", ["k"], ["k", "v"], known)
    assert ids(second) == [("", 6, 2), ("a", 9, 3), ("b", 7, 0)]
    third, none = with_kept_ids(rows(("b", 1), ("b", 2)), "id", ["k"], ["k", "v"], known.unionByName(more))
    assert ids(third) == [("b", 1, 0), ("b", 2, 1)] and none.count() == 0


def test_rebuild_keeps_ids_when_an_early_year_is_added(spark, data_dir, tmp_dir):
    source = f"{data_dir}/sf0.001"
    crop = jobs.read_raw(spark, source, "crop_observations")
    temperature = jobs.stage_temperature_lines(spark, source)
    index = jobs.extract_chem_series(spark, source)
    warehouse = Warehouse(spark, tmp_dir)

    def build(first, last):
        years = F.col("year").between(first, last)
        months = temperature.where(F.year("dt").between(first, last))
        return rebuild_keeping_ids(warehouse, crop.where(years), months, index.where(years))

    columns = ["item_code", "element_code", "year", "value", "flag_code"]

    def keyed(fact):
        return {(r.crop_production_id, *(r[c] for c in columns)) for r in fact.collect()}

    old, temperatures = keyed(build(1990, 2022)), {r.year: r.temperature_id for r in warehouse.read("temperature").collect()}
    new = keyed(build(1980, 2010))
    assert {r for r in old if r[3] <= 2010} == {r for r in new if r[3] >= 1990}
    assert min(r[0] for r in new if r[3] < 1990) == max(r[0] for r in old) + 1
    now = {r.year: r.temperature_id for r in warehouse.read("temperature").collect()}
    assert all(now[y] == i for y, i in temperatures.items() if y in now) and len(set(now.values())) == len(now)
    assert keyed(build(1980, 2010)) == new
    assert keyed(build(1990, 2022)) == old


def test_expiry_leaves_kept_releases(spark, tmp_dir):
    warehouse = Warehouse(spark, tmp_dir)
    steady = warehouse.write(warehouse.new_run(), "steady", spark.range(3))
    warehouse.publish({"steady": steady})
    releases, paths = [], []
    for n in (10, 20, 30):
        paths.append(warehouse.write(warehouse.new_run(), "t", spark.range(n)))
        releases.append(warehouse.publish({"t": paths[-1]}))
    stopped = warehouse.write(warehouse.new_run(), "t", spark.range(99))
    reader = warehouse.read("t", releases[1])
    other = Warehouse(spark, tmp_dir)
    assert set(other.expire(2)) == {paths[0], stopped} and warehouse.read("t", releases[0]).count() == 10
    assert set(warehouse.expire(2)) == {paths[0], stopped}
    assert reader.count() == 20 and warehouse.read("t").count() == 30 and warehouse.read("steady").count() == 3
    with pytest.raises(KeyError):
        warehouse.read("t", releases[0])
    assert warehouse.expire(2) == []


def test_a_taken_or_unfinished_manifest_is_no_release(spark, tmp_dir):
    warehouse = Warehouse(spark, tmp_dir)
    warehouse.publish({"t": warehouse.write(warehouse.new_run(), "t", spark.range(4))})
    with pytest.raises(PublishConflict):
        warehouse._create_text(f"{tmp_dir}/_published/{1:012d}.json", "{}")
    warehouse._create_text(f"{tmp_dir}/_published/{2:012d}.json", '{"tables": {"t"')
    assert warehouse.read("t").count() == 4
    assert warehouse.publish({"u": warehouse.write(warehouse.new_run(), "u", spark.range(2))}) == 3
    assert set(warehouse.published()) == {"t", "u"}
