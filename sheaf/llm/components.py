"""Connected components of a link table, by alternating star contractions.

Every round rewires links towards the smallest node seen so far; links never gather in one
task or on the driver, and each round is stored, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.session import materialize


def _rewire(links: DataFrame, larger_only: bool) -> DataFrame:
    """Connect the neighbours of each node to the smallest of them and the node itself.

    ``larger_only`` moves the neighbours larger than the node (links are seen from both
    ends); otherwise the smaller ones, and the node itself, are moved (seen from the larger end).
    """
    if larger_only:
        seen = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        seen = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    # Stored, so that the join shuffles both sides and Spark can split a node with many links.
    least = materialize(
        seen.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "components-least"
    )
    joined = seen.join(least, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            least.select("a", F.col("low").alias("b"))
        )
    return moved.where("a <> b").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether links lead from each node to its component's smallest one, and nowhere else; ``a`` is above ``b``."""
    up = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    down = links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    ends = up.unionByName(down).groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not ends.agg(F.count_if(F.col("up") + F.col("down") > 1)).first()[0]


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links``.

    ``links`` has two columns of node ids; direction, repeats and self-links do not matter,
    and nodes linked to nothing but themselves are left out, as are links with a NULL.
    """
    ends = F.greatest(*links.columns).alias("a"), F.least(*links.columns).alias("b")
    now = materialize(links.select(*ends).where("a <> b").distinct(), "components")
    while not _settled(now):
        now = materialize(_rewire(_rewire(now, True), False), "components")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
