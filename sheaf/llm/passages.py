"""Removal of every long byte string that occurs more than once in a collection.

Each text gives a few content-defined seeds; only texts around seeds that occur again are
moved.  They are dealt out by seed, and inside a bucket the windows around equal seeds are
sorted and compared with their neighbours, which finds all repeated windows exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.llm.seeds import LENGTH, PIECE, REACH, Hasher, find_seeds, repeated_windows
from sheaf.session import materialize

#: Surroundings compared at a time in a task (about 700 bytes each), at least one seed's.
BUCKET = 20_000
#: A seed with more different surroundings is dealt out window by window instead.
CROWD = 100_000

_SEED = "array<struct<pos:long,seed:long,around:long>>"


def _seeds(text: Column) -> Column:
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = Hasher(4 * PIECE)
        for batch in batches:
            texts = [(x.as_py() or "").encode() for x in batch]
            number, pos, seed, around = find_seeds(texts, hasher)
            order = np.lexsort((pos, number))
            offsets = np.searchsorted(number[order], np.arange(len(texts) + 1))
            fields = [pa.array(x[order]) for x in (pos, seed, around)]
            yield pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, ["pos", "seed", "around"])
            )

    return F.arrow_udf(run, _SEED)(text)


def _packed(text: Column) -> Column:
    """``text`` as compressed UTF-8, to be shuffled at less than half its size."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            yield pa.array([pack((x.as_py() or "").encode()) for x in batch], pa.binary())

    return F.arrow_udf(run, "binary")(text)


def _unpack(packed: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(packed)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The surroundings of the wanted seeds of each text."""
    for batch in batches:
        for row in batch.to_pylist():
            text, places = _unpack(row["packed"]), row["wanted"]
            yield pa.RecordBatch.from_pydict(
                {
                    "id": pa.array([row["id"]] * len(places), batch.schema.field("id").type),
                    "print": [row["print"]] * len(places),
                    "pos": [w["pos"] for w in places],
                    "seed": [w["seed"] for w in places],
                    "text": [text[max(0, w["pos"] - REACH) : w["pos"] + LENGTH] for w in places],
                }
            )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated runs of the surroundings in a partition, which come sorted by seed."""

    def runs(rows: pa.Table) -> pa.RecordBatch:
        pos = rows["pos"].to_numpy()
        number, begin, end = repeated_windows(rows["text"].to_pylist(), np.minimum(pos, REACH))
        picked = rows.select(["id", "print"]).take(pa.array(number)).combine_chunks()
        return pa.RecordBatch.from_arrays(
            [
                *(c.combine_chunks() for c in picked.columns),
                pa.array(pos[number] + begin),
                pa.array(pos[number] + end),
            ],
            ["id", "print", "begin", "end"],
        )

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= BUCKET:
            rows = pa.Table.from_batches(held)
            # The last seed may go on in the next batch.
            whole = int(np.searchsorted(rows["seed"].to_numpy(), rows["seed"][-1].as_py()))
            if whole:
                yield runs(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
    if held:
        yield runs(pa.Table.from_batches(held))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the surroundings, as a hash."""
    hasher = Hasher(REACH + LENGTH)
    for batch in batches:
        for row in batch.to_pylist():
            hasher.load(np.frombuffer(row["text"], np.uint8))
            n = max(0, len(row["text"]) - LENGTH + 1)
            hashes = hasher.parts(slice(0, n), slice(LENGTH, LENGTH + n)).view(np.int64)
            begin = max(0, row["pos"] - REACH) + np.arange(n)
            yield pa.RecordBatch.from_pydict(
                {"id": pa.array([row["id"]] * n, batch.schema.field("id").type),
                 "print": pa.array([row["print"]] * n, pa.int64()), "begin": begin, "window": hashes}
            )


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Byte ranges (``begin``, ``end`` exclusive) of every string of LENGTH bytes that occurs elsewhere too.

    Texts are compared as UTF-8, within and across rows.  Returns ``id``, ``print`` (a hash of
    the text, which tells apart rows that share a key), ``begin`` and ``end``; ranges may
    overlap or repeat.  NULL and texts shorter than LENGTH bytes have none.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text")).withColumn(
        "print", F.xxhash64("text")
    )
    rows = rows.where(F.octet_length("text") >= LENGTH)
    seeds = materialize(
        rows.select("id", "print", F.inline(_seeds(F.col("text")))), "passage-seeds"
    )
    again = materialize(
        seeds.groupBy("seed")
        .agg(F.count(F.lit(1)).alias("n"), (F.min("around") != F.max("around")).alias("mixed"))
        .where("n > 1")
        .select("seed", "mixed"),
        "passage-repeated-seeds",
    )
    seen = materialize(seeds.join(again, "seed"), "passage-places")
    whole = [F.greatest(F.col("pos") - REACH, F.lit(0)).alias("begin"), (F.col("pos") + LENGTH).alias("end")]

    # Equal surroundings repeat as a whole; of each kind, one is compared with the other kinds.
    mixed = seen.where("mixed")
    kinds = materialize(
        mixed.groupBy("seed", "around").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "print", "pos")).alias("one")
        ),
        "passage-surroundings",
    )
    copies = mixed.join(kinds.where("n > 1").select("seed", "around"), ["seed", "around"], "left_semi")
    wanted = (
        kinds.select("one.id", "one.print", F.struct("one.pos", "seed").alias("place"))
        .groupBy("id", "print")
        .agg(F.collect_set("place").alias("wanted"))
    )
    texts = rows.select("id", "print", _packed(F.col("text")).alias("packed"))
    key_type = rows.schema["id"].dataType.simpleString()
    same_row = F.col("t.id").eqNullSafe(F.col("w.id")) & (F.col("t.print") == F.col("w.print"))
    parts = (
        texts.alias("t")
        .join(wanted.alias("w"), same_row)
        .select("t.id", "t.print", "packed", "wanted")
        .mapInArrow(_cut_out, f"id {key_type}, print long, pos long, seed long, text binary")
    )
    crowded = kinds.groupBy("seed").count().where(F.col("count") > CROWD).select("seed")
    compared = f"id {key_type}, print long, begin long, end long"
    found = [seen.where("not mixed").select("id", "print", *whole), copies.select("id", "print", *whole)]
    crowded = materialize(crowded, "passage-crowded-seeds")
    if not crowded.isEmpty():
        parts = materialize(parts, "passage-parts")
        windows = materialize(
            parts.join(crowded, "seed", "left_semi").mapInArrow(
                _windows, f"id {key_type}, print long, begin long, window long"
            ),
            "passage-windows",
        )
        twice = materialize(
            # Neighbouring seeds both show a window that holds them; only different places count.
            windows.withColumn("place", F.xxhash64("id", "print", "begin"))
            .groupBy("window")
            .agg((F.min("place") != F.max("place")).alias("again"))
            .where("again")
            .select("window"),
            "passage-windows-repeated",
        )
        found.append(
            windows.join(twice, "window", "left_semi").select(
                "id", "print", "begin", (F.col("begin") + LENGTH).alias("end")
            )
        )
        parts = parts.join(crowded, "seed", "left_anti")
    found.append(parts.repartition("seed").sortWithinPartitions("seed").mapInArrow(_compare, compared))
    spans = found[0]
    for more in found[1:]:
        spans = spans.unionByName(more)
    return spans


_REMOVED = "struct<kept:binary,removed:array<struct<begin:long,end:long>>,n_bytes:long>"


def _remove(packed: Column, spans: Column) -> Column:
    """The bytes outside all spans, and the spans as maximal runs."""

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, ranges in batches:
            out = []
            for one, own in zip(texts, ranges):
                text, runs = _unpack(one.as_py()), []
                for span in sorted((s["begin"], min(s["end"], len(text))) for s in own.as_py() or ()):
                    if runs and span[0] <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], span[1])
                    else:
                        runs.append([*span])
                cuts = [0, *(x for r in runs for x in r), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
                removed = [{"begin": a, "end": b} for a, b in runs]
                out.append({"kept": kept, "removed": removed, "n_bytes": len(text)})
            span = pa.struct([("begin", pa.int64()), ("end", pa.int64())])
            yield pa.array(
                out, pa.struct([("kept", pa.binary()), ("removed", pa.list_(span)), ("n_bytes", pa.int64())])
            )

    return F.arrow_udf(run, _REMOVED)(packed, spans)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte covered by a string of LENGTH bytes that also starts anywhere else.

    Returns one row per row of ``docs``: the key, ``kept`` (the remaining bytes), ``removed``
    (maximal runs of removed bytes) and ``n_bytes``.  All copies of a passage go, not only later
    ones; overlapping copies count, and passages are judged on the input.
    """
    spans = (
        repeated_spans(docs, key, text)
        .groupBy("id", "print")
        .agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    )
    rows = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text")).select(
        "id", F.xxhash64("text").alias("print"), _packed(F.col("text")).alias("packed")
    )
    same_row = F.col("t.id").eqNullSafe(F.col("s.id")) & (F.col("t.print") == F.col("s.print"))
    return (
        rows.alias("t")
        .join(spans.alias("s"), same_row, "left")
        .select(F.col("t.id").alias(key), _remove(F.col("packed"), F.col("spans")).alias("done"))
        .select(key, "done.*")
    )
