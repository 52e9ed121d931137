"""Near-duplicate detection by circulant MinHash, banding and exact Jaccard similarity.

Two fixed permutations of a ring of 2^32 numbers make the whole signature: the first scatters a
document's shingles, the second, shifted on by one for each coordinate, orders them, and the
least is the coordinate.  Documents that agree on a band of coordinates are candidates, and
every link is confirmed on the full sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheaf.llm.components import connected_components
from sheaf.llm.words import Words, WordReader, groups, mix
from sheaf.operators.joins import lookup_join
from sheaf.session import materialize

#: Bands and coordinates in each: a pair of similarity 0.85 misses all bands once in 10^10 cases.
BANDS, ROWS = 40, 5
#: Shingles whose signatures are computed together, so that they stay in the processor's cache.
_BLOCK = 1 << 16


def _sets(words: Words, n_texts: int, width: int) -> list[np.ndarray]:
    """Sorted distinct shingles of each text as hashes; fewer than ``width`` words are one shingle."""
    h, text = words.hashes, words.text
    n = len(h) - width + 1
    factor = np.uint64(0x9E3779B97F4A7C15)

    def fold(columns: list[np.ndarray]) -> np.ndarray:
        out = np.zeros(len(columns[0]), np.uint64)
        for c in columns:
            out = (out + c) * factor
            out ^= out >> np.uint64(31)
        return out

    ends = np.searchsorted(text, np.arange(n_texts), "right")
    begins = np.concatenate([[0], ends[:-1]])
    shingles = fold([h[j : n + j] for j in range(width)]) if n > 0 else h[:0]
    out = []
    for begin, end in zip(begins.tolist(), ends.tolist()):
        if end - begin >= width:
            own = np.sort(shingles[begin : end - width + 1])
            out.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            out.append(fold([h[i : i + 1] for i in range(begin, end)]) if end > begin else h[:0])
    return out


def _permuted(x: np.ndarray, factors: tuple[int, int], spare: np.ndarray) -> None:
    """Permute the ring of 2^32 numbers in place: multiplying by odd numbers and folding are one to one."""
    for factor, shift in zip(factors, (15, 16)):
        x *= np.uint32(factor)
        np.right_shift(x, np.uint32(shift), out=spare)
        x ^= spare


def _signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """``size`` coordinates for each set; no set may be empty."""
    sizes = np.array([len(s) for s in sets])
    begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    ring = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    x, spare = np.empty_like(ring), np.empty_like(ring)
    _permuted(ring, (0x2C1B3C6D, 0x297A2D39), spare)
    out = np.empty((size, len(sets)), np.uint32)
    for shift in range(size):
        np.add(ring, np.uint32(shift), out=x)
        _permuted(x, (0x7FEB352D, 0x846CA68B), spare)
        np.minimum.reduceat(x, begins, out=out[shift])
    return out.T


def _bands(sets: list[np.ndarray]) -> np.ndarray:
    """One number for each set and band, equal where all coordinates of the band are."""
    parts, block, total = [], [], 0
    for i, one in enumerate(sets):
        block.append(one)
        total += len(one)
        if total >= _BLOCK or i == len(sets) - 1:
            parts.append(_signatures(block, BANDS * ROWS))
            block, total = [], 0
    coordinates = np.concatenate(parts).reshape(-1, BANDS, ROWS).astype(np.uint64)
    out = np.tile(np.arange(BANDS, dtype=np.uint64), (len(coordinates), 1))
    for j in range(ROWS):
        out = mix((out << np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) + out + coordinates[:, :, j])
    return out.view(np.int64)


_PRINT = pa.struct([("n", pa.int64()), ("digest", pa.binary()), ("bands", pa.list_(pa.int64()))])


def _prints(text: Column, width: int) -> Column:
    """Size, digest and bands of the set of shingles of ``text``."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = WordReader()
        for batch in batches:
            out = []
            for _, texts in groups(x or b"" for x in batch.to_pylist()):
                sets = _sets(reader.read(texts), len(texts), width)
                filled = [s for s in sets if len(s)]
                bands = iter(_bands(filled)) if filled else iter(())
                for s in sets:
                    digest = xxhash.xxh3_128_digest(s.tobytes())
                    out.append({"n": len(s), "digest": digest, "bands": next(bands) if len(s) else []})
            yield pa.array(out, _PRINT)

    return F.arrow_udf(run, "struct<n:long,digest:binary,bands:array<long>>")(text.cast("binary"))


def _compared(left: Column, right: Column, width: int, percent: int, differences: bool = False) -> Column:
    """Whether the sets of shingles of two texts are similar, as ``near``.

    With ``differences`` also how ``left`` differs from ``right``, the model: ``differs`` holds all shingles
    that only one of them has.  A text that is similar to ``left``, but not to the model, has more than
    ``spare`` of these differences as well.
    """
    fields = [("near", pa.bool_()), ("differs", pa.list_(pa.int64())), ("spare", pa.int64())]
    fields = fields if differences else fields[:1]

    def compare(a: np.ndarray, b: np.ndarray) -> dict:
        own = ~np.isin(a, b, assume_unique=True)
        shared = len(a) - np.count_nonzero(own)
        near = 100 * shared >= percent * (len(a) + len(b) - shared)
        if not differences:
            return {"near": near}
        differs = np.concatenate([a[own], b[~np.isin(b, a, assume_unique=True)]]).view(np.int64)
        common = len(differs) * (100 + percent) + (100 - percent) * (len(b) - len(a))
        return {"near": near, "differs": differs, "spare": max(common // (2 * (100 + percent)), 0)}

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        reader, last = WordReader(), (None, None)
        for lefts, rights in batches:
            out = []
            for a, b in zip(lefts, rights):
                text = b.as_py() or b""
                if text != last[0]:
                    last = text, _sets(reader.read([text]), 1, width)[0]
                out.append(compare(_sets(reader.read([a.as_py() or b""]), 1, width)[0], last[1]))
            yield pa.array(out, pa.struct(fields))

    kind = "struct<near:boolean,differs:array<long>,spare:long>" if differences else "struct<near:boolean>"
    return F.arrow_udf(run, kind)(left.cast("binary"), right.cast("binary"))


def _with_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``) with their texts in ``docs`` (``id``, ``text``)."""
    pairs = materialize(pairs, "minhash-pairs")
    involved = materialize(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "minhash-involved")
    texts = materialize(lookup_join(docs, involved, "id", "left_semi"), "minhash-texts")
    # Pairs and texts are stored, so Spark can split the pairs of a document that has very many.
    first = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    return first.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")


def _links(rows: DataFrame, docs: DataFrame, width: int, percent: int, crowd: int) -> DataFrame:
    """Enough confirmed links to connect all nodes that are connected; ``rows`` has ``node``, ``n`` and ``band``.

    In every band, the member with the most company, the hub, is compared with all others, which
    connects a large group of near copies at once.  Where that leaves several groups, members of
    different groups are compared with each other: in a band of up to ``crowd`` members all of them,
    in a larger one those that differ from one text, the model, in the same shingles.  Similar
    members share so many differences that each may leave out its most common ones.  Crowds that have
    members in common share a model where they can, so that most members are compared with one only.
    """

    def confirmed(pairs: DataFrame) -> DataFrame:
        compared = _compared(F.col("text_a"), F.col("text_b"), width, percent)
        found = _with_texts(pairs.distinct(), docs).where(compared["near"]).select("a", "b")
        return materialize(found, "minhash-links")

    def fits(one: str, other: str) -> Column:
        return 100 * F.least(one, other) >= percent * F.greatest(one, other)

    def stored(df: DataFrame) -> DataFrame:
        return materialize(df, "minhash-members")

    shared = stored(rows.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1"))
    live = stored(rows.join(shared, "band"))
    company = live.groupBy("node").agg(F.sum("size").alias("company"))
    hubs = live.join(company, "node").groupBy("band").agg(F.max(F.struct("company", "node", "n")).alias("hub"))
    hubs = stored(hubs.select("band", "hub.company", F.col("hub.node").alias("hub"), F.col("hub.n").alias("hub_n")))
    beside = stored(live.join(hubs, "band").where("node <> hub"))
    links = confirmed(beside.where(fits("n", "hub_n")).select(F.col("node").alias("a"), F.col("hub").alias("b")))

    found = stored(connected_components(links))
    grouped = beside.join(found, "node", "left").withColumn("group", F.coalesce("component", "node"))
    grouped = stored(grouped.drop("component"))
    apart = grouped.groupBy("band").agg(F.min("group").alias("g"), F.max("group").alias("h")).where("g <> h")
    rest = stored(grouped.join(stored(apart.select("band")), "band"))
    few = rest.where(F.col("size") <= crowd)
    other = few.select("band", F.col("node").alias("b"), F.col("n").alias("n2"), F.col("group").alias("group2"))
    pairs = few.join(other, "band").where((F.col("node") < F.col("b")) & (F.col("group") != F.col("group2")))
    pairs = pairs.where(fits("n", "n2")).select(F.col("node").alias("a"), "b")

    crowded = rest.where(F.col("size") > crowd)
    best = crowded.groupBy("node").agg(F.max(F.struct("company", "hub")).alias("best"))
    models = stored(crowded.join(best, "node").groupBy("band").agg(F.max("best").alias("model")))
    many = crowded.join(models, "band").select(F.col("node").alias("a"), F.col("model.hub").alias("b"), "n", "group")
    differ = _compared(F.col("text_a"), F.col("text_b"), width, percent, differences=True)
    compared = _with_texts(many.distinct(), docs).select("a", "b", "n", "group", differ.alias("d"))
    compared = stored(compared.select("a", "b", "n", "group", "d.*"))
    size = F.size("differs").alias("m")
    listed = compared.select("a", "b", "n", "group", "near", "spare", size, F.explode("differs").alias("shingle"))
    # Members similar to the model are connected by it, so only differences of the others count.
    links = links.unionByName(compared.where("near").select("a", "b"))
    counts = listed.groupBy("b", "shingle").agg(F.count_if(~F.col("near")).alias("far"), F.count("a").alias("all"))
    common = stored(counts.where("far > 0 AND all > 1").drop("all"))
    commonest = Window.partitionBy("a", "b").orderBy(F.desc("far"), F.desc("shingle"))
    shared = stored(listed.join(common, ["b", "shingle"]).withColumn("place", F.row_number().over(commonest)))
    far, rare = shared.where("NOT near"), shared.where("place > spare")

    def meet(left: DataFrame, right: DataFrame) -> DataFrame:
        other = {"a": "c", "n": "n2", "m": "m2", "group": "group2", "place": "place2"}
        both = left.join(right.select("b", "shingle", *(F.col(x).alias(y) for x, y in other.items())), ["b", "shingle"])
        # At the rarest difference that two members share, the places bound how many they share in all.
        enough = (100 + percent) * (F.col("m") + F.col("m2")) - (100 - percent) * (F.col("n") + F.col("n2"))
        most = 2 * (100 + percent) * F.least("place", "place2")
        both = both.where((F.col("group") != F.col("group2")) & fits("n", "n2") & (most >= enough))
        return both.select(F.least("a", "c").alias("a"), F.greatest("a", "c").alias("b"))

    # A member similar to the model may share few differences with one that is not: that one's all count.
    rare_far = rare.where("NOT near")
    met = meet(rare.where("near"), far).unionByName(meet(rare_far, rare_far))
    return links.unionByName(confirmed(pairs.unionByName(met)))


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    width: int = 5,
    percent: int = 80,
    crowd: int = 32,
) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    Words are separated by ASCII white space, A-Z is lowered, and a text of fewer than ``width``
    words is one shingle.  Returns one row per document: the key, ``n_shingles`` (distinct ones),
    ``component_id``, the smallest key reachable over links, itself included, and ``kept``, whether
    that is the document's own.  NULL and texts without words are linked with nothing.  Equal sets
    are one node, so copies never form pairs; rows that share a key are one document.  A row with
    a NULL key joins the group of an equal text, if there is one with a key, and is not kept.
    At a similarity of 0.8, about one pair in ten million is missed.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    prints = materialize(rows.select("id", _prints(F.col("text"), width).alias("p")).select("id", "p.*"), "minhash")
    nodes = materialize(
        prints.where("n > 0 AND id IS NOT NULL").groupBy("digest")
        .agg(F.min("id").alias("node"), F.first("n").alias("n"), F.first("bands").alias("bands")),
        "minhash-nodes",
    )
    members = nodes.select("node", "n", F.explode("bands").alias("band"))
    found = connected_components(_links(members, rows, width, percent, crowd))
    # Stored, so that the last join shuffles both sides and Spark can split a common text.
    joined = materialize(
        nodes.join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id")),
        "minhash-classes",
    )
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return prints.drop("bands").join(joined, "digest", "left").select(
        F.col("id").alias(key),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"),
    )
