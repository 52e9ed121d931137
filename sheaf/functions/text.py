"""Byte-level text expressions: UTF-8 repair, line endings, CSV field counts.

All functions return Spark ``Column`` expressions, so they run inside
whole-stage code generation with no Python in the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One well-formed UTF-8 sequence, written over the upper-case hex text of the
# bytes (two hex digits per byte): ASCII, then the 2-, 3- and 4-byte forms of
# RFC 3629 (no overlong forms, no surrogates, nothing above U+10FFFF).
_CONT = "[89AB][0-9A-F]"
UTF8_SEQUENCE_HEX = (
    "(?:[0-7][0-9A-F]"
    f"|C[2-9A-F]{_CONT}|D[0-9A-F]{_CONT}"
    f"|E0[AB][0-9A-F]{_CONT}|E[1-9A-CEF]{_CONT}{_CONT}|ED[89][0-9A-F]{_CONT}"
    f"|F0[9AB][0-9A-F]{_CONT}{_CONT}|F[1-3]{_CONT}{_CONT}{_CONT}|F48[0-9A-F]{_CONT}{_CONT})"
)
# From where the previous match ended (\G), take every valid sequence that
# follows (possessively, so nothing is given back), then one byte that cannot
# start a valid sequence.  Matches therefore always cover whole bytes.
_INVALID_BYTE_HEX = r"\G(" + UTF8_SEQUENCE_HEX + r"*+)[0-9A-F]{2}"
_MARK = "ZZ"  # never a hex digit pair
_QUESTION_MARK_HEX = "3F"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _marked_hex(raw: Column) -> Column:
    return F.regexp_replace(F.hex(raw), _INVALID_BYTE_HEX, "$1" + _MARK)


def utf8_text(raw: Column | str, replacement_hex: str = _QUESTION_MARK_HEX) -> Column:
    """Decode binary as UTF-8, putting ``?`` in place of every invalid byte.

    Valid input takes the cheap path (a check and a reinterpretation of the
    bytes); only invalid input goes through the hex rewrite.
    """
    raw = _as_column(raw)
    as_string = raw.cast("string")
    repaired = F.decode(
        F.unhex(F.replace(_marked_hex(raw), F.lit(_MARK), F.lit(replacement_hex))), "UTF-8"
    )
    return F.when(F.is_valid_utf8(as_string), as_string).otherwise(repaired)


def invalid_utf8_bytes(raw: Column | str) -> Column:
    """Number of bytes that are not part of a well-formed UTF-8 sequence."""
    raw = _as_column(raw)
    marked = _marked_hex(raw)
    n = (F.length(marked) - F.length(F.replace(marked, F.lit(_MARK), F.lit("")))) / 2
    return F.when(F.is_valid_utf8(raw.cast("string")), F.lit(0)).otherwise(n.cast("int"))


def drop_trailing_cr(text: Column | str) -> Column:
    """Remove one carriage return at the very end of a line (CRLF files)."""
    return F.regexp_replace(_as_column(text), r"\r\z", "")


def csv_field_count(text: Column | str, sep: str = ",", quote: str = '"') -> Column:
    """Number of fields of one CSV line: separators outside quoted sections, plus one.

    A doubled quote inside a quoted field splits it into two quoted runs, which
    removes the same characters, so it needs no special case.
    """
    text = _as_column(text)
    q = "\\" + quote
    unquoted = F.regexp_replace(text, f"{q}[^{q}]*{q}", "")
    seps = F.length(unquoted) - F.length(F.replace(unquoted, F.lit(sep), F.lit("")))
    return (seps / F.length(F.lit(sep))).cast("int") + 1


_WHOLE = r"^\s*[+-]?\d+\s*$"
_NUMBERS = {
    "int": _WHOLE,
    "bigint": _WHOLE,
    "double": r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$",
}


def number(text: Column, type_name: str) -> Column:
    """``text`` as an int, bigint or double, NULL unless it is a plain decimal number.

    A cast alone would also take Java's forms, such as 12.5d.
    """
    return F.when(text.rlike(_NUMBERS[type_name]), text).try_cast(type_name)
