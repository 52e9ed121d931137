"""The descriptions that each provenance flag has had, as definition files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheaf.sources.csv_lines import FLAG_FIELDS, load_lines


def flag_history(lines: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Every version of every flag after the files of ``lines``, which come after those of ``known``.

    Files count in the order of their names.  The last line of a file that defines a code gives its
    description; a description unlike the code's latest one starts a new version.  ``from_file``
    started a version, and ``to_file`` the next one; it is NULL for the current version.  Codes and
    descriptions are compared exactly, and NULL is one like any other.
    """
    defined = load_lines(lines, FLAG_FIELDS, keep=("file_name", "line_no"))
    found = defined.groupBy("flag_code", F.col("file_name").alias("from_file")).agg(
        F.max(F.struct("line_no", "flag_description"))["flag_description"].alias("flag_description")
    )
    found = found.withColumn("version", F.lit(0))
    if known is not None:
        found = found.unionByName(known.where("to_file IS NULL").drop("to_file"))
    # The stored version of a code comes before all new files, whatever its own file is called.
    files = Window.partitionBy("flag_code").orderBy(F.col("version").desc(), "from_file")
    before = F.lag(F.struct("flag_description")).over(files)
    changed = found.withColumn("before", before).where(
        F.col("before").isNull() | ~F.col("before.flag_description").eqNullSafe(F.col("flag_description"))
    )
    first = F.greatest(F.first("version").over(files), F.lit(1))
    history = changed.select(
        "flag_code",
        (first + F.row_number().over(files) - 1).alias("version"),
        "flag_description",
        "from_file",
        F.lead("from_file").over(files).alias("to_file"),
    )
    return history if known is None else history.unionByName(known.where("to_file IS NOT NULL"))


def current_flags(history: DataFrame) -> DataFrame:
    """The flag dimension: each code once, under its current description."""
    return history.where("to_file IS NULL").select("flag_code", "flag_description")
