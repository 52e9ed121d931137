"""JSON Lines without a given schema: every field and its type, found from all records.

Each task summarises its own lines, and only these summaries are shuffled: one row per
path and type.  The fields found are the columns and types with which the lines are then read.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KINDS = {str: "string", bool: "boolean", float: "double", list: "array", dict: "object", type(None): "null"}


def _no_number(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


def _kind(value: object) -> str:
    if type(value) is int:
        return "bigint" if -(1 << 63) <= value < 1 << 63 else "double"
    return _KINDS[type(value)]


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: Counter[tuple[str, str]] = Counter()
    for batch in batches:
        for line in batch.column(0).to_pylist():
            record = json.loads(line or "null", parse_constant=_no_number)
            if type(record) is not dict:
                raise ValueError(f"not a JSON object: {line!r:.80}")
            left = list(record.items())
            while left:
                path, value = left.pop()
                found[path, _kind(value)] += 1
                if type(value) is dict:
                    left += [(f"{path}.{name}", inner) for name, inner in value.items()]
                elif type(value) is list:
                    left += [(f"{path}[]", inner) for inner in value]
    paths, kinds = zip(*found) if found else ((), ())
    yield pa.RecordBatch.from_arrays(
        [pa.array(paths, pa.string()), pa.array(kinds, pa.string()), pa.array(found.values(), pa.int64())],
        ["path", "kind", "n"],
    )


def infer_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """``path, type, n_values, n_null`` of every field of the JSON objects in ``line``.

    Items of a list at ``p`` have the path ``p[]``, fields of an object ``p.name``.  ``type`` is what all
    values but nulls share: string, boolean, bigint, double (also for a mix of numbers), array or
    object; if they share none, or are all null, it is string.  A line that isn't an object fails the job.
    """
    counts = lines.select(line).mapInArrow(_count_fields, "path string, kind string, n long")
    kinds = F.collect_set(F.when(F.col("kind") != "null", F.col("kind")))
    found = counts.groupBy("path").agg(
        F.sum("n").alias("n_values"),
        F.coalesce(F.sum(F.when(F.col("kind") == "null", F.col("n"))), F.lit(0)).alias("n_null"),
        F.sort_array(kinds).alias("kinds"),
    )
    numbers = F.col("kinds") == F.array(F.lit("bigint"), F.lit("double"))
    shared = F.when(F.size("kinds") == 1, F.col("kinds")[0]).when(numbers, F.lit("double")).otherwise(F.lit("string"))
    return found.select("path", shared.alias("type"), "n_values", "n_null")


def _ddl(path: str, types: dict[str, str]) -> str:
    """The type of the field at ``path`` as Spark writes it; what is in neither list nor object is read as text."""
    kind = types.get(path, "string")
    if kind == "array":
        return f"array<{_ddl(f'{path}[]', types)}>"
    if kind == "object":
        names = [p[len(path) + 1 :] for p in types if p.startswith(f"{path}.") and not p.endswith("[]")]
        inner = [n for n in names if not any(n.startswith(f"{m}.") or n.startswith(f"{m}[]") for m in names)]
        return f"struct<{','.join(f'`{_quoted(n)}`:{_ddl(f'{path}.{n}', types)}' for n in inner)}>" if inner else "string"
    return kind


def _quoted(name: str) -> str:
    return name.replace("`", "``")


def read_with_fields(lines: DataFrame, fields: DataFrame, line: str = "line") -> DataFrame:
    """One row per line and one column per top-level field of ``fields`` (see ``infer_fields``).

    Spark compares column names without regard to case; of fields that differ only in it, the later
    ones get a number.
    """
    types = {r["path"]: r["type"] for r in fields.select("path", "type").collect()}
    nested = {p for p, kind in types.items() if kind in ("array", "object")}
    top = [p for p in sorted(types) if not any(p.startswith((f"{q}.", f"{q}[]")) for q in nested if q != p)]
    seen: Counter[str] = Counter(p.lower() for p in top)
    alone = [p for p in top if seen[p.lower()] == 1]
    schema = ",".join(f"`{_quoted(p)}` {_ddl(p, types)}" for p in alone)
    rows = lines.select(line, F.from_json(line, schema).alias("r")) if alone else lines.select(line)
    columns, given = [], Counter()
    for p in top:
        if p in alone:
            columns.append(F.col(f"r.`{_quoted(p)}`").alias(p))
            continue
        given[p.lower()] += 1
        name = p if given[p.lower()] == 1 else f"{p}_{given[p.lower()]}"
        columns.append(F.from_json(line, f"`{_quoted(p)}` {_ddl(p, types)}")[p].alias(name))
    return rows.select(*columns)
