"""Records of large CSV files whose quoted fields hold line breaks, read by many tasks.

Spark splits a text file into blocks of lines, but a line break may lie inside quotes, and whether
it does depends on all quotes before it.  So quotes are counted first, per block; their running
sum tells for each block whether it begins inside quotes.  Then every block joins its lines into
records on its own, and only a record that reaches into another block is put together from its parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A whole record, a part that goes on with an earlier block's record, or the begin of one that goes on.
_WHOLE, _MORE, _BEGIN = 0, 1, 2


def _join_lines(inside_at: dict[str, set[int]], skip_first: bool) -> Callable:
    """Joins each block's lines into records; ``inside_at`` has the blocks, by file, that begin inside quotes."""

    def pieces(place: tuple[str, int], kind: int, records: pa.Array | list[bytes]) -> pa.RecordBatch:
        n = len(records)
        columns = [pa.array([place[0]] * n, pa.string()), pa.array([place[1]] * n, pa.int64())]
        columns += [pa.array([kind] * n, pa.int32()), pa.array(records, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["file_name", "block", "kind", "raw"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, inside, kind, skip, lines = None, False, _WHOLE, False, []
        for batch in batches:
            names, blocks, raw, odd = batch.columns
            files = names.dictionary_encode().indices.to_numpy()
            new = np.flatnonzero((np.diff(files) != 0) | (np.diff(blocks.to_numpy()) != 0)) + 1
            for begin, end in zip([0, *new.tolist()], [*new.tolist(), len(raw)]):
                if begin == end:
                    continue
                if (here := (names[begin].as_py(), blocks[begin].as_py())) != place:
                    if lines:
                        yield pieces(place, kind or _BEGIN, [b"\n".join(lines)])
                    place, lines, skip = here, [], skip_first and here[1] == 0
                    inside = here[1] in inside_at.get(here[0], ())
                    kind = _MORE if inside else _WHOLE
                own = raw.slice(begin, end - begin)
                quotes = np.cumsum(odd.slice(begin, end - begin).to_numpy(zero_copy_only=False))
                after = (quotes + inside) % 2 == 1
                alone = ~after & ~np.concatenate([[inside], after[:-1]])
                inside = bool(after[-1])
                if skip and alone[0]:
                    own, after, alone, skip = own.slice(1), after[1:], alone[1:], False
                yield pieces(place, _WHOLE, own.filter(pa.array(alone)))
                for i in np.flatnonzero(~alone).tolist():
                    lines.append(own[i].as_py())
                    if not after[i]:
                        if not skip:
                            yield pieces(place, kind, [b"\n".join(lines)])
                        lines, kind, skip = [], _WHOLE, False
        if lines:
            yield pieces(place, kind or _BEGIN, [b"\n".join(lines)])

    return run


def read_records(spark: SparkSession, path: str | list[str], header: bool = True) -> DataFrame:
    """Every CSV record as ``raw`` bytes, with its ``file_name``; without each file's first if ``header``.

    Records end with a line feed outside double quotes (a quote inside quotes is doubled).  Empty
    lines are no records.  A file that ends inside quotes gives its last record as it is.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("raw"),
        (F.length(F.regexp_replace("value", '[^"]', "")) % 2 == 1).alias("odd"),
    )
    # One row per block.
    counted = lines.groupBy("file_name", "block").agg(F.count_if("odd").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("file_name").orderBy("block"))
    sums = counted.select("file_name", "block", "n", so_far.alias("after")).where("after % 2 = 1 OR (after - n) % 2 = 1")
    inside_at: dict[str, set[int]] = {}
    for row in sums.toLocalIterator():
        # A file is named here also if it only ends inside quotes.
        blocks = inside_at.setdefault(row["file_name"], set())
        if (row["after"] - row["n"]) % 2:
            blocks.add(row["block"])

    found = lines.mapInArrow(
        _join_lines(inside_at, header), "file_name string, block long, kind int, raw binary"
    )
    whole = found.where(F.col("kind") == _WHOLE).select("file_name", "raw")
    if inside_at:
        so_far = Window.partitionBy("file_name").orderBy("block", "kind")
        parts = found.where(F.col("kind") != _WHOLE).withColumn("record", F.count_if(F.col("kind") == _BEGIN).over(so_far))
        ordered = F.sort_array(F.collect_list(F.struct("block", F.hex("raw").alias("raw"))))
        joined = parts.groupBy("file_name", "record").agg(ordered.alias("parts"))
        text = F.array_join("parts.raw", "0A")  # The hexadecimal line feed.
        whole = whole.unionByName(joined.select("file_name", F.unhex(text).alias("raw")))
    return whole.where(~F.col("raw").isin(bytearray(b""), bytearray(b"\r")))
