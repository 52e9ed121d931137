"""The command line runs the refresh and single jobs."""

import tempfile

from sheaf.__main__ import _job_names, main


def test_run_job_writes_parquet(spark, data_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/trend"
    assert main(["run", "production_trend", f"{data_dir}/sf0.001", "--output", out], spark=spark) == 0
    assert spark.read.parquet(out).count() > 0
    assert "production_trend" in _job_names() and "refresh" in _job_names()


def test_refresh_publishes(spark, data_dir):
    from sheaf.tables.warehouse import Warehouse

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert main(["refresh", f"{data_dir}/sf0.001", f"{root}/wh"], spark=spark) == 0
    assert Warehouse(spark, f"{root}/wh").read("crop_production").count() > 0


def test_refresh_from_files_needs_every_source(spark):
    import pytest

    with pytest.raises(SystemExit):
        main(["refresh-files", "warehouse", "--temperature", "t", "--flags", "f", "--crop", "c"], spark=spark)
