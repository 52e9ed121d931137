"""Collocations: phrases whose words occur together more often than apart.

The search grows phrases from pairs of words, best first, by branch and bound.  No phrase that
begins with a pair can score higher than the pair's count over that count plus the count of
its first word.  So only pairs whose bound reaches the score of the last phrase wanted are grown,
and this repeats until no other pair can change the answer.  Counts always cover all texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheaf.llm.words import WordReader, groups, mix
from sheaf.session import materialize

SPACES, MARKS = b" \t", b".,;:!?\n\v\f\r"
#: A score is a phrase's count over those of its two parts, times this.
SCALE = 2_000_000
#: Phrases that a task counts at a time.
_BLOCK = 1 << 19
#: Bits of a filter, 8 MB whatever the data; a full one lets more phrases through, never fewer.
_BITS, _BUCKET = 26, 15


def _filter_of(pairs: DataFrame) -> Broadcast:
    """A bitmap with the slots of all ``pairs`` (arrays ``p`` of two words) set."""
    slot = F.col("p")[0].bitwiseXOR(F.shiftright(F.col("p")[1], 20)).bitwiseAND(F.lit((1 << _BITS) - 1))
    buckets = pairs.groupBy(F.shiftright(slot, _BUCKET).alias("at")).agg(
        F.bitmap_construct_agg(slot.bitwiseAND(F.lit((1 << _BUCKET) - 1))).alias("bits")
    )
    bits = np.zeros((1 << _BITS - _BUCKET, 1 << _BUCKET - 3), np.uint8)
    for row in buckets.toLocalIterator():
        bits[row["at"]] = np.frombuffer(row["bits"], np.uint8)
    return pairs.sparkSession.sparkContext.broadcast(bits.ravel())


def _passes(bits: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    slot = (first ^ (second >> 20)) & ((1 << _BITS) - 1)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Words of some texts at a time, their hashes (different in each language) and the texts' languages."""
    reader, seeds = WordReader(SPACES, MARKS), {}
    for batch in batches:
        langs = batch.column(0).to_pylist()
        for first, texts in groups(batch.column(1).to_pylist()):
            own = langs[first : first + len(texts)]
            for lang in set(own) - seeds.keys():
                seeds[lang] = xxhash.xxh64_intdigest(lang.encode())
            words = reader.read(texts)
            seed = np.array([seeds[lang] for lang in own], np.uint64)[words.text]
            yield words, mix(words.hashes ^ seed).view(np.int64), own
        # Else the worker keeps the memory of its largest batch.
        pa.default_memory_pool().release_unused()


def _distinct(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct row of ``columns`` stands first, and how often it occurs."""
    key = np.zeros(len(columns[0]), np.uint64)
    for c in columns:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + c.view(np.uint64))
    order = np.argsort(key)
    key = key[order]
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else order
    return order[starts], np.diff(np.append(starts, len(key)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, hashes, langs in _read(batches):
        at, n = _distinct([hashes])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([langs[i] for i in words.text[at]], pa.string()),
                pa.array([words.bytes_at(i) for i in at], pa.binary()),
                pa.array(hashes[at]),
                pa.array(n, pa.int64()),
            ],
            ["lang", "word", "w", "n"],
        )


def _count_phrases(find: Callable) -> Callable:
    """Counts what ``find`` takes from the words and pieces of texts: lists of equally long arrays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = [], 0

        def counted() -> pa.RecordBatch:
            columns = [np.concatenate(c) for c in zip(*found)]
            at, n = _distinct(columns)
            out = [pa.array(c[at]) for c in columns] + [pa.array(n, pa.int64())]
            return pa.RecordBatch.from_arrays(out, [*(f"w{i + 1}" for i in range(len(columns))), "n"])

        for words, hashes, _ in _read(batches):
            for columns in find(hashes, words.piece):
                found.append(columns)
                total += len(columns[0])
            if total >= _BLOCK:
                yield counted()
                found, total = [], 0
        if found:
            yield counted()

    return run


def _pairs(frequent: Broadcast) -> Callable:
    """Finds neighbours of which both are frequent words."""

    def find(w: np.ndarray, piece: np.ndarray) -> Iterator[list[np.ndarray]]:
        common = _passes(frequent.value, w, w)
        at = np.flatnonzero(common[:-1] & common[1:] & (piece[:-1] == piece[1:]))
        yield [w[at], w[at + 1]]

    return find


def _longer(grown: Broadcast, frequent: Broadcast) -> Callable:
    """Finds phrases of three and four words that begin with a grown pair and hold frequent pairs only."""

    def find(w: np.ndarray, piece: np.ndarray) -> Iterator[list[np.ndarray]]:
        linked = _passes(frequent.value, w[:-1], w[1:]) & (piece[:-1] == piece[1:])
        at = np.flatnonzero(linked[:-1] & linked[1:])
        at = at[_passes(grown.value, w[at], w[at + 1])]
        yield [w[at], w[at + 1], w[at + 2], np.zeros(len(at), np.int64)]
        at = at[at + 3 < len(w)]
        at = at[linked[at + 2]]
        yield [w[at], w[at + 1], w[at + 2], w[at + 3]]

    return find


def _counted(texts: DataFrame, find: Callable, n_words: int, least: int, label: str) -> DataFrame:
    """Phrases as arrays ``p`` of word hashes that ``find`` meets ``least`` times or more in all texts."""
    names = [f"w{i + 1}" for i in range(n_words)]
    counts = texts.mapInArrow(_count_phrases(find), ", ".join(f"{c} long" for c in [*names, "n"]))
    frequent = counts.groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    # A missing fourth word is zero.
    return materialize(
        frequent.select(F.array_remove(F.array(*names), F.lit(0).cast("long")).alias("p"), "n"), label
    )


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with its language, its lowest-scoring known ``cut`` and two marks.

    ``open``: a part was not counted yet, so the score may still fall.  ``dropped``: a longer
    phrase has four fifths of its count or more.
    """
    size = F.size("p")
    parts = phrases.select("p", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "p", "a", "k", F.slice("p", 1, F.col("k")).alias("first"), F.slice("p", F.col("k") + 1, size - F.col("k")).alias("rest")
    )
    left = counts.select(F.col("p").alias("first"), F.col("n").alias("l"), "lang")
    right = counts.select(F.col("p").alias("rest"), F.col("n").alias("r"))
    score = F.expr(f"CAST(a AS DECIMAL(20,0)) * {SCALE} DIV (CAST(l AS DECIMAL(20,0)) + r)")
    cuts = parts.join(left, "first").join(right, "rest", "left").groupBy("p", "a").agg(
        F.max("lang").alias("lang"),
        F.min(F.when(F.col("r").isNotNull(), F.struct(score.alias("score"), "k", "l", "r"))).alias("cut"),
        F.bool_or(F.col("r").isNull()).alias("open"),
    )
    longer = phrases.where(size > 2)
    inside = (
        longer.select(F.explode(F.array(F.slice("p", 1, size - 1), F.slice("p", 2, size - 1))).alias("p"), "n")
        .groupBy("p").agg(F.max("n").alias("longer"))
    )
    dropped = F.coalesce(F.col("longer") * 5 >= F.col("a") * 4, F.lit(False))
    return cuts.join(inside, "p", "left").select("p", "a", "lang", "cut", "open", dropped.alias("dropped"))


def _last_scores(scored: DataFrame, top: int) -> DataFrame:
    """Per language, the scores of phrase number ``top`` (``last``) and twice that (``further``), if there are so many."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"))
    ranked = scored.where("NOT dropped").select("lang", "cut.score").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= 2 * top).groupBy("lang").agg(
        *[F.max(F.when(F.col("rank") == at, F.col("score"))).alias(n) for n, at in (("last", top), ("further", 2 * top))]
    )


def _to_grow(scored: DataFrame, grown: DataFrame | None, top: int) -> DataFrame:
    """Pairs not yet grown on which the first ``2 * top`` phrases of some language may depend.

    ``now`` tells whether the first ``top`` may depend on the pair already.
    """
    reach = scored.join(F.broadcast(_last_scores(scored, top)), "lang", "left").fillna(0, ["last", "further"])
    pairs = reach.where("size(p) = 2")
    bound = F.expr(f"CAST(a AS DECIMAL(20,0)) * {SCALE} DIV (CAST(cut.l AS DECIMAL(20,0)) + a)")
    high = pairs.where(bound >= F.col("further")).select("p", (bound >= F.col("last")).alias("now"))
    wanted = reach.where("cut.score >= further AND NOT dropped").withColumn("now", F.expr("cut.score >= last"))
    # A longer phrase may begin one word earlier.
    starts = wanted.where("size(p) < 4").groupBy(F.col("p")[0].alias("start")).agg(
        F.min("a").alias("least"), F.min(F.when(F.col("now"), F.col("a"))).alias("least_now")
    )
    before = pairs.join(starts, pairs["p"][1] == starts["start"]).where("a * 5 >= least * 4")
    before = before.select("p", F.expr("coalesce(a * 5 >= least_now * 4, false)").alias("now"))
    rest = wanted.where("open").select(F.slice("p", 2, 2).alias("p"), "now")
    found = high.unionByName(before).unionByName(rest).groupBy("p").agg(F.bool_or("now").alias("now"))
    return found if grown is None else found.join(grown, "p", "left_anti")


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of two to four words of each language, by how closely their words belong together.

    Texts are cut into pieces at punctuation and line breaks and then into words; A-Z is lowered.
    ``a`` counts a phrase's occurrences within pieces, ``least`` or more; ``l`` and ``r`` those of the
    two parts of its weakest cut, ``score`` is ``a / (l + r)`` times two million, rounded down, and
    ``n`` counts the language's words.  A phrase is left out if a longer one has four fifths of its
    count.  Ties go to the larger ``a``, then to the phrase that sorts first.  NULL texts are empty, a NULL
    language is ``und``.  Words are told apart by 64-bit hashes.
    """
    texts = docs.select(
        F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).cast("binary").alias("text")
    )
    words = materialize(
        texts.mapInArrow(_count_words, "lang string, word binary, w long, n long")
        .groupBy("w", "lang", "word").agg(F.sum("n").alias("n")),
        "phrase-words",
    )
    frequent = words.where(F.col("n") >= least)
    counts = frequent.select(F.array("w").alias("p"), "n", "lang")
    common = _filter_of(frequent.select(F.array("w", "w").alias("p")))
    pairs = _counted(texts, _pairs(common), 2, least, "phrase-pairs")
    linked = _filter_of(pairs)
    phrases, grown = pairs, None
    while True:
        known = counts.unionByName(phrases, allowMissingColumns=True)
        scored = materialize(_scored(phrases, known), "phrase-scores")
        # Looking further than asked makes up for phrases that turn out to be parts of others.
        more = materialize(_to_grow(scored, grown, top), "phrase-grown")
        if more.where("now").isEmpty():
            break
        more = more.select("p")
        begun = _filter_of(more)
        longer = _counted(texts, _longer(begun, linked), 4, least, "phrase-longer")
        begun.destroy()
        start = longer.withColumn("start", F.slice("p", 1, 2))
        longer = start.join(more.select(F.col("p").alias("start")), "start", "left_semi").drop("start")
        phrases = phrases.unionByName(longer)
        grown = more if grown is None else grown.unionByName(more)

    last = F.broadcast(_last_scores(scored, top))
    best = scored.where("NOT dropped").join(last, "lang").where("last IS NULL OR cut.score >= last")
    spelled = (
        best.select("p", F.posexplode("p").alias("at", "w"))
        .join(frequent.select("w", "word"), "w")
        .groupBy("p").agg(F.sort_array(F.collect_list(F.struct("at", F.col("word").cast("string").alias("word")))).alias("s"))
        .select("p", F.array_join("s.word", " ").alias("phrase"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.join(spelled, "p").select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    ranked = ranked.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score")
    )
