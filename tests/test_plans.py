"""Physical plans: replicated dimensions, pushed filters, no Python in the hot path."""

from sheaf.operators import aggregates
from sheaf.operators.aggregates import distinct_rows
from sheaf.plans import jobs
from sheaf.plans.dimensions import element_dim
from sheaf.plans.fact import fact_observations
from sheaf.schema import CROP_OBSERVATIONS
from tests import fixture


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _explain(df) -> str:
    return df._jdf.queryExecution().toString()


def test_fact_lookups_are_broadcast_and_filter_pushed(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")  # else pushed filters are cut short
    try:
        text = _explain(jobs.production_trend(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert text.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in text
    assert "EqualTo(area,Republic of Calvera)" in text and "EqualTo(element_code,51)" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_duplicate_report_moves_rows_once(spark, data_dir):
    plan = _plan(jobs.duplicate_observation_report(spark, f"{data_dir}/sf0.001"))
    assert plan.count("Exchange hashpartitioning") == 1


def test_units_of_elements_are_found_without_sorting_crop_rows(spark):
    rows = [(51, "Production", "t"), (51, "Production", None), (31, "Area", "ha"), (31, "Area", "acre")]
    elements = element_dim(spark.createDataFrame(rows, "element_code int, element string, unit string"))
    lowest = [line for line in _plan(elements).splitlines() if "Aggregate" in line][-1]
    assert "HashAggregate" in lowest
    assert sorted(tuple(r) for r in elements.collect()) == [(31, "Area", None), (51, "Production", "t")]


def test_denormalized_view_replicates_dimensions(spark, data_dir):
    from sheaf.plans import analytics
    from sheaf.plans.dimensions import element_dim, flag_dim, item_dim
    from sheaf.sources import read_raw

    d = f"{data_dir}/sf0.001"
    fact = spark.read.parquet(jobs.build_crop_fact(spark, d).inputFiles()[0].rsplit("/", 1)[0])
    crop = read_raw(spark, d, "crop_observations")
    view = analytics.denormalized_fact(
        fact, item_dim(crop), element_dim(crop), flag_dim(jobs._staged_flags(spark, d)),
        jobs._temperature(spark, d), jobs._chem_index(spark, d), 2000, 2010,
    )
    plan = _explain(view)
    assert plan.count("BroadcastHashJoin") >= 5
    assert "SortMergeJoin" not in plan
    assert "PushedFilters: [IsNotNull(year), GreaterThanOrEqual(year,2000), LessThanOrEqual(year,2010)]" in plan


def test_area_filter_reaches_the_scan(spark, data_dir):
    df = jobs.filter_area_year_range(spark, f"{data_dir}/sf0.001")
    plan = _explain(df)
    assert "EqualTo(area,Republic of Calvera)" in plan
    assert "GreaterThanOrEqual(year,1961)" in plan


def test_number_all_observations_has_no_single_partition_window(spark, data_dir):
    df = jobs.number_all_observations(spark, f"{data_dir}/sf0.001")
    plan = _explain(df)
    assert "SinglePartition" not in plan.split("== Physical Plan ==")[1].split("BroadcastExchange")[0]


def test_repeats_are_removed_after_rows_are_dealt_out(spark, data_dir):
    crop = jobs._crop(spark, f"{data_dir}/sf0.001")
    found = jobs.distinct_crop_observations(spark, f"{data_dir}/sf0.001")
    assert found.count() == crop.distinct().count()
    # Plans are printed from the last step to the first: none removes repeats before the shuffle.
    plan = _plan(found)
    assert plan.count("Exchange") == 1 and "HashAggregate" not in plan[plan.index("Exchange"):].split("== Initial")[0]
    assert distinct_rows(crop, ["year"], 20_000_000).rdd.getNumPartitions() == 21


def test_fact_rows_are_dealt_out_before_repeats_are_removed(spark):
    crop = spark.createDataFrame(fixture.CROP, CROP_OBSERVATIONS)
    temperature = spark.createDataFrame([(7, 1961)], "temperature_id BIGINT, year INT")
    index = spark.createDataFrame([(5, 1962)], "production_id BIGINT, year INT")
    plan = _plan(fact_observations(crop.union(crop), temperature, index, "United States of America"))
    dealt = plan.index("Exchange hashpartitioning(item_code")
    assert "HashAggregate" in plan[:dealt] and "keys=[item_code" not in plan[dealt:].split("== Initial")[0]


def test_repeats_of_many_fact_rows_are_removed_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(aggregates, "_ROWS_PER_TASK", 10)
    crop = spark.createDataFrame(fixture.CROP[:1], CROP_OBSERVATIONS).drop("item_code")
    crop = crop.crossJoin(spark.range(995).selectExpr("CAST(id AS INT) AS item_code"))
    temperature = spark.createDataFrame([(7, 1961)], "temperature_id BIGINT, year INT")
    index = spark.createDataFrame([(5, 1962)], "production_id BIGINT, year INT")
    found = fact_observations(crop.union(crop), temperature, index, crop.first()["area"])
    assert found.count() == 995
    assert found.rdd.getNumPartitions() == 200
