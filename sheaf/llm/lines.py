"""Removal of repeated runs of lines, found by winnowing over line hashes.

Of the lines in every window of about ``least_words`` words, the one with the least hash is a
fingerprint, so any run that long shares a fingerprint with its copies.  Fingerprints that
occur at several positions are joined, each match is extended over the lines around it, and of
every repeated run the first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.session import materialize

_PRINTS = "array<struct<line:int,hash:long,runs:array<struct<first:int,last:int,run:binary>>>>"
_RUN = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("run", pa.binary())])
_PRINT = pa.list_(pa.struct([("line", pa.int32()), ("hash", pa.int64()), ("runs", pa.list_(_RUN))]))


def winnow(text: str, least_words: int) -> list[dict]:
    """Fingerprint lines of ``text``, each with the runs of lines that chose it.

    A window starts at any line and is the shortest run from there with ``least_words`` words.
    Its runs are the window and, line by line, its extensions up to just before the next
    window ends, or to the end of the text.  Any stretch of ``least_words`` words or more is thus a
    union of such runs, wherever it ends.
    """
    lines = text.encode(errors="surrogatepass").split(b"\n")
    sizes = [len(line.split()) for line in lines]
    hashes = [xxhash.xxh64_intdigest(line) for line in lines]
    chosen: dict[int, list[dict]] = {}
    last, words, least = -1, 0, -1
    for first in range(len(lines)):
        before = last
        while words < least_words and last + 1 < len(lines):
            last += 1
            words += sizes[last]
        if words < least_words:
            break
        # The old minimum and the lines that came in, or all lines once it has gone.
        fresh = range(first, last + 1) if least < first else (least, *range(before + 1, last + 1))
        least = min(fresh, key=hashes.__getitem__)
        words -= sizes[first]
        runs = chosen.setdefault(least, [])
        run = xxhash.xxh3_128(b"\n".join(lines[first : last + 1]))
        runs.append({"first": first, "last": last, "run": run.digest()})
        end, rest = last + 1, words
        while end < len(lines) and (rest := rest + sizes[end]) < least_words:
            run.update(b"\n" + lines[end])
            runs.append({"first": first, "last": end, "run": run.digest()})
            end += 1
    return [
        {"line": at, "hash": hashes[at] - (1 << 63), "runs": runs} for at, runs in chosen.items()
    ]


def _winnowed(text: Column, least_words: int) -> Column:
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([winnow(x.as_py() or "", least_words) for x in batch], _PRINT)

    return F.arrow_udf(run, _PRINTS)(text)


def _without(text: Column, ranges: Column) -> Column:
    """``text`` without the lines inside ``ranges``, and how many lines it had and lost."""
    kind = pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_removed", pa.int64())])

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            out = []
            for one, own in zip(texts, spans):
                value = one.as_py()
                lines = (value or "").split("\n")
                gone = {i for s in own.as_py() or () for i in range(s["first"], s["last"] + 1)}
                if gone:
                    value = "\n".join(x for i, x in enumerate(lines) if i not in gone)
                out.append({"text": value, "n_lines": len(lines), "n_removed": len(gone)})
            yield pa.array(out, kind)

    return F.arrow_udf(run, "struct<text:string,n_lines:long,n_removed:long>")(text, ranges)


def repeated_runs(docs: DataFrame, key: str, text: str, least_words: int) -> DataFrame:
    """``id``, ``print`` (hash of the text) and ``ranges`` of lines repeated from an earlier place."""
    rows = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    prints = materialize(
        rows.select(
            "id", F.xxhash64("text").alias("print"), F.inline(_winnowed(F.col("text"), least_words))
        ),
        "line-prints",
    )
    place = F.xxhash64("id", "print", "line")
    again = materialize(
        prints.groupBy("hash").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a <> b").select("hash"),
        "line-prints-repeated",
    )
    runs = materialize(
        prints.join(again, "hash", "left_semi").select("id", "print", F.inline("runs")), "line-runs"
    )
    first = materialize(
        runs.groupBy("run")
        .agg(F.min(F.struct("id", "print", "first")).alias("one"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("run", "one"),
        "line-runs-first",
    )
    # The runs of a repeated stretch overlap or meet, so a later copy is covered from end to end.
    later = runs.join(first, "run").where(F.struct("id", "print", "first") != F.col("one"))
    return later.groupBy("id", "print").agg(F.collect_set(F.struct("first", "last")).alias("ranges"))


def remove_repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = 50
) -> DataFrame:
    """Delete runs of lines with ``least_words`` words or more that occurred before.

    The first occurrence, by key and then by line, stays; runs are judged on the input.  Returns
    all columns of ``docs`` with the remaining lines as ``text``, and ``n_lines`` and ``n_removed``
    (which replace columns of those names).  NULL stays NULL; rows repeated with the same key
    and text are judged as one.
    """
    found = repeated_runs(docs, key, text, least_words).select(
        F.col("id").alias("__id"), F.col("print").alias("__print"), F.col("ranges").alias("__ranges")
    )
    own = F.xxhash64(F.coalesce(text, F.lit("")))
    joined = docs.join(found, docs[key].eqNullSafe(F.col("__id")) & (own == F.col("__print")), "left")
    done = joined.withColumn("__done", _without(F.col(text), F.col("__ranges")))
    return done.withColumns(
        {text: F.col("__done.text"), "n_lines": F.col("__done.n_lines"), "n_removed": F.col("__done.n_removed")}
    ).drop("__id", "__print", "__ranges", "__done")
