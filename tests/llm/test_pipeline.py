"""The corpus pipeline from end to end, on given documents and odd rows made up for the test."""

import corpus_pipeline
from pyspark.sql import functions as F


def _source(spark, data_dir, folder, extra, items):
    """The given small tables with further documents and benchmark items."""
    source = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    more = spark.createDataFrame(extra, "doc_id long, text string")
    more = more.select("doc_id", "text", *[F.lit(None).cast(docs.schema[c].dataType).alias(c) for c in docs.columns[2:]])
    # Named like what some operators add.
    docs.unionByName(more).withColumn("n_lines", F.lit(7)).write.parquet(f"{folder}/documents.parquet")
    benchmark = spark.read.parquet(f"{source}/benchmark.parquet").select(F.col("item_id").cast("string"), "text")
    benchmark.unionByName(spark.createDataFrame(items, benchmark.schema)).write.parquet(f"{folder}/benchmark.parquet")
    spark.read.parquet(f"{source}/labels.parquet").write.parquet(f"{folder}/labels.parquet")
    return benchmark.first().text


def test_contaminated_rows_go_whatever_their_id(spark, data_dir, tmp_dir):
    passage = _source(spark, data_dir, tmp_dir, [(1, "x")], [("short", "the"), ("none", None)])
    rows = [(None, f"so {passage} it is"), (None, "the clean one"), (5, f"{passage}"), (5, "the other row"), (6, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, tmp_dir).collect()
    assert set(map(tuple, kept)) == {(None, "the clean one"), (5, "the other row"), (6, None), (7, "")} and len(kept) == 4


def test_whole_pipeline(spark, data_dir, tmp_dir, monkeypatch):
    steady = " ".join(f"plain{i * i % 89}" for i in range(120))
    passage = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").first().text
    extra = [(900001, steady), (900002, steady), (900003, None), (900004, f"{passage} and more"), (None, f"{passage}")]
    _source(spark, data_dir, tmp_dir, extra, [("short", "a")])
    schemas = []
    stages = [
        (name, lambda *args, stage=stage: schemas.append((args[1].columns, stage(*args))) or schemas[-1][1])
        for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    result = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, tmp_dir).collect()}
    assert result[900001] > 0 and 900004 not in result and None not in result
    # The copy lost its repeated lines, and texts without words are one group.
    assert result.get(900002, 0) == result.get(900003, 0) == 0
    assert all(out.columns == columns for columns, out in schemas[:-1])
    assert len(result) > 100


def test_empty_tables(spark, data_dir, tmp_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs, f"{data_dir}/sf0.001").count() == 0
