r"""Secret scanning with a trigram index in front of the regular expressions.

For each rule, a Boolean query over trigrams is derived from its regular expression: every
match must contain them.  A batch of texts is indexed once (trigram to texts, only for
trigrams that some rule asks for), postings are intersected, and the expression runs on the
candidates alone.  A rule without mandatory trigrams scans every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from re import _constants as ops
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Assigned credentials, cloud access keys and long hexadecimal strings.
RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}", least=16),
)

#: A query holds for a text if each clause does; a clause holds if all trigrams of one of its sets occur.
Query = list[list[frozenset[bytes]]]

_MOST_STRINGS = 64


def _clause(strings: set[str]) -> Query:
    """The constraint that one of ``strings`` occurs; none if one is too short to have a trigram."""
    forms = [s.encode() for s in strings]
    if any(len(s) < 3 for s in forms):
        return []
    return [[frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in forms]]


def _lower(code: int) -> str:
    return chr(code).lower() if code < 128 else chr(code)


def _exact(node: tuple) -> set[str] | None:
    """All strings that a parsed node can match, in lower case, if they are few."""
    op, value = node
    if op is ops.LITERAL:
        return {_lower(value)}
    if op is ops.IN and all(o is ops.LITERAL for o, _ in value) and len(value) <= 4:
        return {_lower(v) for _, v in value}
    if op is ops.SUBPATTERN:
        return _all_exact(value[-1])
    if op is ops.BRANCH:
        parts = [_all_exact(x) for x in value[1]]
        return None if None in parts else set().union(*parts)
    if op is ops.MAX_REPEAT and value[:2] == (0, 1):
        inner = _all_exact(value[2])
        return None if inner is None else inner | {""}
    return None


def _all_exact(nodes) -> set[str] | None:
    found = {""}
    for node in nodes:
        more = _exact(node)
        if more is None or len(found) * len(more) > _MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, more)}
    return found


def _derive(nodes) -> Query:
    query: Query = []
    run = {""}
    for node in nodes:
        more = _exact(node)
        if more is not None and len(run) * len(more) <= _MOST_STRINGS:
            run = {a + b for a, b in product(run, more)}
            continue
        query += _clause(run)
        run = more if more is not None else {""}
        if more is None:
            op, value = node
            if op is ops.SUBPATTERN:
                query += _derive(value[-1])
            elif op is ops.MAX_REPEAT and value[0] >= 1:
                query += _derive(value[2])
            elif op is ops.BRANCH:
                options = [_derive(x) for x in value[1]]
                if all(options):
                    query.append([s for q in options for s in q[0]])
    return query + _clause(run)


def trigram_query(pattern: str) -> Query:
    """Trigrams that any text matching ``pattern`` must contain, letters in lower case.

    An empty query means that no trigram is mandatory.
    """
    return _derive(parser.parse(pattern))


class _Index:
    """Which texts of a batch hold which of the wanted trigrams."""

    def __init__(self, wanted: set[bytes]):
        self.slot = {t: i + 1 for i, t in enumerate(sorted(wanted))}
        self.table = np.zeros(1 << 24, np.int16)
        for t, i in self.slot.items():
            self.table[int.from_bytes(t, "big")] = i

    def postings(self, texts: list[str]) -> np.ndarray:
        """A Boolean row per wanted trigram (row 0 is unused), a column per text."""
        held = np.zeros((len(self.slot) + 1, len(texts)), bool)
        forms = [t.encode(errors="surrogatepass").lower() for t in texts]
        # Two NULs between texts keep a trigram from spanning them.
        data = np.frombuffer(b"\0\0".join(forms), np.uint8).astype(np.uint32)
        if len(data) >= 3:
            found = self.table[(data[:-2] << 16) | (data[1:-1] << 8) | data[2:]]
            at = np.flatnonzero(found)
            ends = np.cumsum([len(f) + 2 for f in forms])
            held[found[at], np.searchsorted(ends, at, side="right")] = True
        return held

    def candidates(self, query: Query, held: np.ndarray) -> np.ndarray:
        chosen = np.ones(held.shape[1], bool)
        for clause in query:
            chosen &= np.any(
                [np.all(held[[self.slot[t] for t in grams]], axis=0) for grams in clause], axis=0
            )
        return np.flatnonzero(chosen)


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
#: Characters indexed at a time; a longer text is indexed by itself, whole.
_CHUNK = 4_000_000


def find_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans of secrets in ``text``: an array of ``kind``, ``start``, ``end`` (code points, end exclusive).

    Per rule, the leftmost non-overlapping matches that are long enough, ordered by start
    and then by the order of the rules.  NULL and empty texts have none.
    """
    queries = [trigram_query(r.pattern) for r in rules]
    wanted = {t for q in queries for clause in q for grams in clause for t in grams}

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _Index(wanted)
        compiled = [re.compile(r.pattern, re.ASCII) for r in rules]

        def spans(texts: list[str]) -> list[list[tuple[str, int, int]]]:
            found: list[list] = [[] for _ in texts]
            held = index.postings(texts)
            for order, (rule, query, regex) in enumerate(zip(rules, queries, compiled)):
                for k in index.candidates(query, held):
                    for m in regex.finditer(texts[k]):
                        if len(m[rule.group]) >= rule.least:
                            found[k].append((m.start(), order, m.end()))
            return [[(rules[o].kind, s, e) for s, o, e in sorted(x)] for x in found]

        for batch in batches:
            out, part, size = [], [], 0
            for value in batch:
                part.append(value.as_py() or "")
                size += len(part[-1])
                if size >= _CHUNK:
                    out += spans(part)
                    part, size = [], 0
            out += spans(part)
            yield pa.array(
                [[dict(zip(("kind", "start", "end"), s)) for s in one] for one in out], _SPANS
            )

    typed = "array<struct<kind:string,start:int,end:int>>"
    return F.arrow_udf(scan, typed)(text)
