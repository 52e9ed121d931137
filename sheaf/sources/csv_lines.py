"""Typed loading of CSV text that arrives as a table of raw lines.

Input rows are ``(file_name, line_no, raw)`` with ``raw`` the bytes of one
line.  Loading decodes the bytes as UTF-8 (each invalid byte becomes ``?``),
drops a trailing CR, skips the first ``skip_lines`` lines of every file,
splits fields on the separator outside double quotes, and binds them by
position to typed columns.  An empty field, quoted or not, is NULL.

The parse keeps a ``reason`` for every malformed line (``field_count`` or
``bad_value``), so the same code serves a strict load, which fails the job on
the first malformed line, and a quarantine report of all of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.functions.text import csv_field_count, drop_trailing_cr, invalid_utf8_bytes, number, utf8_text
from sheaf.functions.time import pattern_to_utc


@dataclass(frozen=True)
class CsvField:
    """One positional CSV field: its column name, Spark type and, for dates, the pattern."""

    name: str
    type: str  # string, int, bigint, double, date, timestamp_ntz
    pattern: str | None = None

    def convert(self, text: Column) -> Column:
        if self.type == "string":
            return text
        if self.type == "date":
            return F.try_to_date(text, self.pattern or "yyyy-MM-dd")
        if self.type == "timestamp_ntz" and self.pattern:
            return pattern_to_utc(text, self.pattern)
        return number(text, self.type) if self.type in ("int", "bigint", "double") else text.try_cast(self.type)


TEMPERATURE_FIELDS = (
    CsvField("dt", "date", "yyyy-MM-dd"),
    CsvField("average_temperature", "double"),
    CsvField("average_temperature_uncertainty", "double"),
    CsvField("country", "string"),
)

FLAG_FIELDS = (CsvField("flag_code", "string"), CsvField("flag_description", "string"))


def decode_lines(lines: DataFrame, raw_col: str = "raw") -> DataFrame:
    """Add ``text`` (UTF-8 with ``?`` for bad bytes, no trailing CR) and ``n_replaced``."""
    return lines.withColumns(
        {
            "text": drop_trailing_cr(utf8_text(raw_col)),
            "n_replaced": invalid_utf8_bytes(raw_col),
        }
    )


def parse_lines(
    lines: DataFrame,
    fields: Sequence[CsvField],
    skip_lines: int = 1,
    raw_col: str = "raw",
    sep: str = ",",
    keep: Sequence[str] = ("file_name", "line_no"),
) -> DataFrame:
    """Parse every data line; adds the typed fields and ``reason`` (NULL when well formed)."""
    decoded = decode_lines(lines.where(F.col("line_no") > skip_lines) if skip_lines else lines, raw_col)
    text_schema = ", ".join(f"`_f{i}` STRING" for i in range(len(fields)))
    parsed = decoded.select(
        *keep,
        "text",
        csv_field_count("text", sep).alias("_n_fields"),
        F.from_csv(F.col("text"), text_schema, {"sep": sep, "quote": '"', "escape": '"'}).alias(
            "_p"
        ),
    )
    typed = {f.name: f.convert(F.col(f"_p._f{i}")) for i, f in enumerate(fields)}
    bad_value = F.lit(False)
    for i, f in enumerate(fields):
        if f.type != "string":
            bad_value = bad_value | (F.col(f"_p._f{i}").isNotNull() & typed[f.name].isNull())
    reason = F.when(F.col("_n_fields") != len(fields), F.lit("field_count")).when(
        bad_value, F.lit("bad_value")
    )
    return parsed.select(
        *keep, *[c.alias(n) for n, c in typed.items()], reason.alias("reason")
    )


def load_lines(
    lines: DataFrame,
    fields: Sequence[CsvField],
    skip_lines: int = 1,
    raw_col: str = "raw",
    sep: str = ",",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Strict load: the typed rows, or a failed job at the first malformed line.

    Columns of ``lines`` named in ``keep`` come first, as they are.

    Every output column carries the check (evaluated once per row), so any
    write or read of a column parses and checks every line.  A filter would
    be pushed below the parse by the optimizer and parse each line twice.
    """
    place = ("file_name", "line_no")
    parsed = parse_lines(lines, fields, skip_lines, raw_col, sep, (*place, *(c for c in keep if c not in place)))
    message = F.concat(
        F.lit("malformed CSV line "),
        F.col("file_name"),
        F.lit(":"),
        F.coalesce(F.col("line_no").cast("string"), F.lit("?")),
        F.lit(" ("),
        F.col("reason"),
        F.lit(")"),
    )
    bad = F.col("reason").isNotNull()
    return parsed.select(
        *keep,
        *[F.when(bad, F.raise_error(message)).otherwise(F.col(f.name)).alias(f.name) for f in fields],
    )


def quarantine_lines(
    lines: DataFrame,
    fields: Sequence[CsvField],
    source: str,
    skip_lines: int = 1,
    raw_col: str = "raw",
    sep: str = ",",
) -> DataFrame:
    """Every malformed data line with its reason: ``source, file_name, line_no, reason, raw``."""
    parsed = parse_lines(lines, fields, skip_lines, raw_col, sep, keep=("file_name", "line_no", raw_col))
    return parsed.where(F.col("reason").isNotNull()).select(
        F.lit(source).alias("source"), "file_name", "line_no", "reason", F.col(raw_col).alias("raw")
    )


def invalid_utf8_lines(lines: DataFrame, source: str, raw_col: str = "raw") -> DataFrame:
    """Lines whose bytes are not valid UTF-8, with the repaired text and the bad-byte count."""
    bad = lines.where(~F.is_valid_utf8(F.col(raw_col).cast("string")))
    return decode_lines(bad, raw_col).select(
        F.lit(source).alias("source"), "file_name", "line_no", "text", "n_replaced"
    )
