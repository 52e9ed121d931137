"""Surrogate keys are dense, ordered and independent of input partitioning."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from sheaf.operators.keys import with_ordered_ids


def _data(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        a = rnd.choice([None, 1, 2, 3])
        b = rnd.choice([None, "x", "y", "z", "é"])
        rows.append((a, b, rnd.choice([None, 1.5, 2.5])))
    rows += rows[:400]  # exact repeats
    rows += [(9, "hot", 1.0)] * 1500  # one row repeated many times
    return spark.createDataFrame(rows, "a INT, b STRING, c DOUBLE")


def test_matches_row_number_and_ignores_partitioning(spark):
    df = _data(spark)
    order = ["a", "b", "c"]
    expected = df.withColumn(
        "id", F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_last() for c in order])) - 1
    )
    want = sorted((r.id, r.a, r.b, r.c) for r in expected.collect())
    for parts in (1, 3, 17):
        got = with_ordered_ids(df.repartition(parts), "id", order).collect()
        assert sorted((r.id, r.a, r.b, r.c) for r in got) == want


def test_start_step_and_small_path(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "x INT")
    big = with_ordered_ids(df, "k", ["x"], start=10, step=5).collect()
    small = with_ordered_ids(df, "k", ["x"], start=10, step=5, small=True).collect()
    assert sorted((r.k, r.x) for r in big) == [(10, 1), (15, 2), (20, 3)]
    assert sorted((r.k, r.x) for r in small) == sorted((r.k, r.x) for r in big)
