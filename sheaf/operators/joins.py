"""Joins of a large table to small lookup tables.

A lookup side is broadcast only after its size in bytes is checked against a
limit; above it the join falls back to a shuffle join, so a dimension that
grows past expectations slows the job down instead of exhausting memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes a lookup side may hold and still be copied to every executor.
DEFAULT_BROADCAST_BYTES = 128 << 20


def size_in_bytes(df: DataFrame) -> int:
    """Bytes of all values: text by its length, other columns and each row's header 8 bytes."""
    text = [f.name for f in df.schema if f.dataType.simpleString() in ("string", "binary")]
    width = sum((F.coalesce(F.octet_length(df[c]), F.lit(0)) for c in text), F.lit(8 * (len(df.columns) + 1)))
    return df.agg(F.sum(width.cast("long"))).first()[0] or 0


def replicate(dim: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``dim`` with a broadcast hint when it holds at most ``max_bytes`` bytes.

    The check is a job over ``dim``; pass a stored table (or one written with
    ``sheaf.session.materialize``) so that it does not recompute an expensive plan.
    """
    return F.broadcast(dim) if size_in_bytes(dim) <= max_bytes else dim


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "left",
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``fact`` to ``dim``; ``dim`` is replicated when its size allows.

    A fact row with no match keeps NULLs (left join); a key held by several
    dimension rows repeats the fact row, as SQL does.
    """
    return fact.join(replicate(dim, max_bytes), on, how)
