"""Near-duplicate detection by SimHash fingerprints.

Fingerprints are cut into blocks so that any two within the allowed distance agree on several
of them (pigeonhole).  Fingerprints are joined on those blocks and pairs verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.llm.components import connected_components
from sheaf.session import materialize

#: Shingles hashed at a time; a longer text is still hashed whole.
_STEP = 1 << 16


def _simhash(text: str, width: int) -> int:
    words = text.encode(errors="surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < width:
        shingles = iter([b" ".join(words)])
        total = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
        total = len(words) - width + 1
    counts = np.zeros(64, np.int64)
    for begin in range(0, total, _STEP):
        n = min(_STEP, total - begin)
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(next(shingles), 42) for _ in range(n)), "<u8", n
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<i8")[0])


def simhash(text: Column, width: int = 3) -> Column:
    """64-bit fingerprint of the word shingles of ``text``, repeats included.

    Words are separated by ASCII white space and A-Z is lowered.  A text of fewer than
    ``width`` words is one shingle; NULL and texts without words have fingerprint zero.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([_simhash(x.as_py() or "", width) for x in batch], pa.int64())

    return F.arrow_udf(run, "long")(text)


def _masks(bits: list[int], blocks: int, shared: int) -> list[int]:
    """Signed 64-bit masks of every choice of ``shared`` blocks of the given bit positions."""
    parts = [bits[i * len(bits) // blocks : (i + 1) * len(bits) // blocks] for i in range(blocks)]
    masks = [sum(1 << b for part in chosen for b in part) for chosen in combinations(parts, shared)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _links(prints: DataFrame, distance: int, crowd: int) -> DataFrame:
    """Pairs of nodes whose fingerprints differ in at most ``distance`` bits, each at least once."""
    blocks = 2 * distance
    masks = _masks(list(range(64)), blocks, blocks - distance)
    finer = [
        _masks([b for b in range(64) if not m >> b & 1], blocks, blocks - distance) for m in masks
    ]

    def keyed(rows: DataFrame, choice: Column) -> DataFrame:
        return rows.select("node", "print", F.explode(choice).alias("mask")).select(
            "node", "print", "mask", F.col("print").bitwiseAND(F.col("mask")).alias("block")
        )

    def pairs(rows: DataFrame) -> DataFrame:
        other = rows.select("mask", "block", F.col("node").alias("node2"), F.col("print").alias("print2"))
        close = F.bit_count(F.col("print").bitwiseXOR(F.col("print2"))) <= distance
        return (
            rows.join(other, ["mask", "block"])
            .where((F.col("node") < F.col("node2")) & close)
            .select("node", "node2")
        )

    rows = keyed(prints, F.array(*map(F.lit, masks)))
    crowded = materialize(
        rows.groupBy("mask", "block").count().where(F.col("count") > crowd), "crowded-blocks"
    )
    if crowded.isEmpty():
        return pairs(rows)
    # A crowded block is cut once more: its pairs also agree on some blocks of the other bits.
    sub = F.create_map(
        *(x for m, f in zip(masks, finer) for x in (F.lit(m), F.array(*(F.lit(m | g) for g in f))))
    )
    again = rows.join(crowded, ["mask", "block"], "left_semi").withColumn("finer", sub[F.col("mask")])
    return pairs(rows.join(crowded, ["mask", "block"], "left_anti")).unionByName(
        pairs(keyed(again, F.col("finer")).distinct())
    )


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    width: int = 3,
    distance: int = 3,
    crowd: int = 2000,
) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``distance`` (1 or more) differing bits.

    Returns one row per document: the key, ``fingerprint`` (16 lower-case hexadecimal digits)
    and ``component_id``, the smallest key reachable over links, itself included.  Equal
    fingerprints are one node, so copies never form pairs.  Blocks holding more than ``crowd``
    fingerprints are cut finer; no link is lost.  Keys must not be NULL to be linked.
    """
    prints = materialize(
        docs.select(F.col(key).alias("id"), simhash(F.col(text), width).alias("print")), "simhash"
    )
    nodes = materialize(prints.groupBy("print").agg(F.min("id").alias("node")), "simhash-nodes")
    found = connected_components(_links(nodes, distance, crowd))
    # Stored, so that the last join shuffles both sides and Spark can split a common fingerprint.
    groups = materialize(
        nodes.join(found, "node", "left").select(
            "print", F.coalesce("component", "node").alias("component_id")
        ),
        "simhash-groups",
    )
    return prints.join(groups, "print").select(
        F.col("id").alias(key),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
