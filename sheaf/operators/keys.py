"""Repeatable surrogate keys in a total order, computed without a single-partition step.

``with_ordered_ids`` gives rows the numbers ``start, start + step, ...`` in the
order of ``order_by`` (ascending, NULLs last), like ``ROW_NUMBER() OVER
(ORDER BY ...)``, but distributed:

1. a global sort range-partitions the rows (the sort key ends with a
   tie-breaker, so even one value repeated across a third of the data is
   split over many tasks);
2. ``monotonically_increasing_id`` encodes each row's partition and its
   position inside it;
3. the tagged rows are written once under ``spark.checkpoint.dir``, which cuts
   the lineage and freezes the positions if an executor is lost later;
4. per-partition row counts (one row per partition) become offsets, which are
   broadcast and added.

Rows that are equal in every ``order_by`` column get consecutive numbers in
an unspecified order between them.  For inputs that are small by
construction (one row per year, say), ``small=True`` uses one window instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheaf.session import materialize, scratch_path

_POS = "_sheaf_pos"
_TIE = "_sheaf_tie"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _order(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in cols]


def with_ordered_ids(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[str | Column],
    *,
    start: int = 0,
    step: int = 1,
    small: bool = False,
    first: bool = True,
) -> DataFrame:
    """``df`` with ``id_col`` (BIGINT) numbering rows in ``order_by`` order from ``start``.

    To continue an existing table, pass its largest key plus one as ``start``.
    With ``first`` the key column is placed before the others.
    """
    columns = df.columns
    start_col = F.lit(start).cast("bigint")
    if small:
        rank = F.row_number().over(Window.orderBy(*_order(order_by))) - 1
        numbered = df.withColumn(id_col, (start_col + rank * step).cast("bigint"))
    else:
        numbered = _distributed_ids(df, id_col, order_by, start_col, step)
    ordered = [id_col, *columns] if first else [*columns, id_col]
    return numbered.select(*ordered)


def _distributed_ids(
    df: DataFrame, id_col: str, order_by: Sequence[str | Column], start: Column, step: int
) -> DataFrame:
    spark = df.sparkSession
    tagged = (
        df.withColumn(_TIE, F.monotonically_increasing_id())
        .orderBy(*_order(order_by), F.col(_TIE))
        .drop(_TIE)
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    path = scratch_path(spark, "ordered-ids")
    tagged.write.parquet(path)
    stored = spark.read.schema(tagged.schema).parquet(path)

    part = F.shiftright(F.col(_POS), _LOCAL_BITS)
    local = F.col(_POS).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = stored.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per sort partition: small by construction, so one window is fine.
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    joined = stored.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    rank = F.col("_offset") + local
    return joined.withColumn(id_col, (start + rank * step).cast("bigint")).drop(
        "_part", "_offset", _POS
    )


def with_kept_ids(
    df: DataFrame, id_col: str, key: Sequence[str], order_by: Sequence[str], known: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """``df`` with the ids that its rows had before, and the ids given now for the first time.

    ``known`` holds every id ever given: the columns of ``key``, ``nth`` and ``id_col``.  Rows are known by
    their ``key`` (NULLs equal); several rows with one key are told apart by their place ``nth`` in
    the order of ``order_by``.  New rows are numbered in that order after the largest known id, so an
    id is never given to another row, and a row that comes back gets its own again.
    """
    place = Window.partitionBy(*key).orderBy(*_order(order_by))
    rows = materialize(df.withColumn("nth", F.row_number().over(place)), "keyed-rows")
    start, old, new = 0, None, rows
    if known is not None:
        largest = known.agg(F.max(id_col)).first()[0]
        start = 0 if largest is None else largest + 1
        same = [rows[c].eqNullSafe(known[c]) for c in (*key, "nth")]
        old = rows.join(known, same).select(rows["*"], known[id_col])
        new = rows.join(known, same, "left_anti")
    numbered = materialize(with_ordered_ids(new, id_col, order_by, start=start, first=False), "new-ids")
    every = numbered if old is None else old.unionByName(numbered)
    return every.drop("nth"), numbered.select(*key, "nth", id_col)
