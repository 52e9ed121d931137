"""Where jobs put intermediate and versioned data.

Jobs that must cut lineage or stage files write under the shared folder the
cluster names in ``spark.checkpoint.dir``.  Each call gets a fresh,
uniquely named sub-folder, so concurrent or repeated runs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared work folder of the session (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the work root."""
    return f"{work_root(spark)}/sheaf/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the work root and return the stored copy.

    Cuts the lineage: later jobs (a size check, a broadcast, a retried task
    after a lost executor) read the stored rows instead of recomputing them.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    # The schema is known, so the read needs no footer scan to discover it.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)
