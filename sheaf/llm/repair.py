"""Repair of a conversation's structure by depth-first branch and bound.

A conversation is sound if its roles follow the pattern: an optional system turn, then user
and assistant in turn, ending with the assistant; or if it is empty.  Turns are kept (K), given
the other role (R), deleted (D), or empty ones inserted (I), each at a price, and the cheapest
edits are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Prices; a truncated turn that stays costs TRUNCATED more.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: Positions in the pattern: where it may begin, after system, after user, after assistant.
_BEGIN, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The position that a turn of some role leads to, by position and initial.
_NEXT = (
    {"s": _SYSTEM, "u": _USER},
    {"u": _USER},
    {"a": _ASSISTANT},
    {"u": _USER},
)
_COMPLETE = (_BEGIN, _ASSISTANT)
#: The role that an edited turn gets, by position.
_ROLE = ("user", "user", "assistant", "user")

_SPACES = " \t\n\v\f\r"
BLANK, DUPLICATE, CUT = "blank", "duplicate", "truncated"


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each turn, given as role and text."""
    found, seen = [], set()
    for role, text in turns:
        end = text.rstrip(_SPACES)[-1:]
        if not end:
            found.append(BLANK)
        elif (role, text) in seen:
            found.append(DUPLICATE)
        else:
            found.append(None if end in ".!?" else CUT)
        seen.add((role, text))
    return found


def _choices(initial: str, fault: str | None, at: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with the next turn: edit, price and position afterwards, by edit."""
    yield "D", DELETE, at
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED if fault else 0
        if initial in _NEXT[at]:
            yield "K", extra, _NEXT[at][initial]
        yield "R", REROLE + extra, _NEXT[at][_ROLE[at][0]]


def _least_rest(initials: list[str], found: list[str | None]) -> list[int]:
    """For every turn, the least price of all turns from it on, whatever came before."""
    after = [_NEXT[at][_ROLE[at][0]] for at in range(4)]

    def inserted(costs: list[int]) -> list[int]:
        for _ in range(2):
            costs = [min(costs[at], INSERT + costs[after[at]]) for at in range(4)]
        return costs

    costs = inserted([0 if at in _COMPLETE else 2 * INSERT for at in range(4)])
    rest = [min(costs)]
    for initial, fault in zip(reversed(initials), reversed(found)):
        costs = inserted(
            [min(price + costs[then] for _, price, then in _choices(initial, fault, at)) for at in range(4)]
        )
        rest.append(min(costs))
    return rest[::-1]


def cheapest_repair(initials: list[str], found: list[str | None]) -> tuple[int, str]:
    """Least price of a repair, and of the repairs at that price the one whose edits sort first.

    Edits are tried in the order of their letters, so of two ways to the same turn and position
    at the same price, the first one found sorts first, and the later is not followed.
    """
    n, rest = len(initials), _least_rest(initials, found)
    # Two insertions lead from the beginning to any position, so some repair costs no more.
    best, audit = rest[0] + 2 * INSERT + 1, ""
    reached: dict[tuple[int, int], int] = {}
    edits: list[str] = []
    stack = [(0, "", 0, 0, _BEGIN)]
    while stack:
        depth, edit, cost, i, at = stack.pop()
        if cost + rest[i] >= best or cost >= reached.get((i, at), best):
            continue
        reached[i, at] = cost
        del edits[depth:]
        edits.append(edit)
        if i == n and at in _COMPLETE:
            best, audit = cost, "".join(edits)
            continue
        steps = [("I", INSERT, _NEXT[at][_ROLE[at][0]], i)]
        if i < n:
            steps += [(e, price, then, i + 1) for e, price, then in _choices(initials[i], found[i], at)]
        for e, price, then, j in sorted(steps, reverse=True):
            stack.append((depth + 1, e, cost + price, j, then))
    return best, audit


def repaired(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """``turns`` after the edits of ``audit``."""
    out, left, at = [], iter(turns), _BEGIN
    for edit in audit:
        role, text = (_ROLE[at], "") if edit == "I" else next(left)
        if edit == "D":
            continue
        if edit == "R":
            role = _ROLE[at]
        at = _NEXT[at][role[0]]
        out.append((role, text))
    return out


def _repair(turns: list[tuple[int | None, str, str]]) -> dict:
    said = [(role, text) for _, role, text in turns]
    initials, found = [role[:1] for role, _ in said], faults(said)
    cost, audit = cheapest_repair(initials, found)
    numbers = {turn for turn, _, _ in turns if turn is not None}
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        BLANK: found.count(BLANK),
        DUPLICATE: found.count(DUPLICATE),
        CUT: found.count(CUT),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in repaired(said, audit)],
    }


_NUMBERS = ("gaps", BLANK, DUPLICATE, CUT, "illegal", "cost")
_KIND = pa.struct(
    [(c, pa.int64()) for c in _NUMBERS]
    + [("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
)
_DDL = f"struct<{','.join(f'{c}:long' for c in _NUMBERS)},audit:string,repaired:array<struct<role:string,text:string>>>"


def repair_conversations(
    turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Faults of every conversation, its cheapest repair and the repaired turns.

    Turns are sorted by number (NULL first), then role, then text.  A turn's first fault counts:
    ``blank`` text, ``duplicate`` of an earlier turn, or ``truncated``, not ending like a sentence.
    ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose roles don't follow each other.
    ``cost`` and ``audit`` give the price and edits of the repair, ``repaired`` its turns in order.
    NULL roles and texts count as empty; a role of another initial than s, u or a, or without
    one, fits nowhere.  Rows with a NULL key form one conversation.  One conversation is one task's work.
    """
    rows = turns.select(
        F.col(key).alias("key"),
        F.struct(
            F.col(turn).cast("long").alias("turn"),
            F.coalesce(F.col(role), F.lit("")).alias("role"),
            F.coalesce(F.col(text), F.lit("")).alias("text"),
        ).alias("one"),
    )

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [_repair([(t["turn"], t["role"], t["text"]) for t in chat.as_py()]) for chat in batch], _KIND
            )

    chats = rows.groupBy("key").agg(F.sort_array(F.collect_list("one")).alias("turns"))
    done = chats.select(F.col("key").alias(key), F.arrow_udf(run, _DDL)("turns").alias("done"))
    return done.select(key, "done.*")


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each of ``conversations`` (column ``conv_id``): faults, repair and a digest of the result.

    A conversation without turns needs no repair.
    """
    done = repair_conversations(turns).withColumnRenamed("conv_id", "key")
    every = conversations.select("conv_id").distinct()
    joined = every.join(done, every["conv_id"].eqNullSafe(done["key"]), "left")
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return joined.select(
        "conv_id",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in _NUMBERS],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.sha2(F.coalesce(F.array_join(lines, "\n"), F.lit("")), 256).alias("repaired_sha256"),
    )
