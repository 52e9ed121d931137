"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole ISO 8601 date or date-time, with an optional zone designator.
_ISO = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*([Zz]|[+-]\d{2}(:?\d{2})?)?)?$"

# ISO 8601 date-time that ends in a zone designator: Z, +hh, +hhmm or +hh:mm.
_WITH_OFFSET = r"[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*(Z|z|[+-]\d{2}(:?\d{2})?)$"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_to_utc(text: Column | str) -> Column:
    """Parse ISO 8601 text into a UTC ``TIMESTAMP_NTZ``.

    A numeric offset or ``Z`` is applied; text without one is taken as UTC
    wall-clock time.  Text that is not a date-time gives NULL.  The result is
    computed from epoch microseconds, so the session time zone never enters.
    """
    # ISO 8601 allows hh:mm without seconds; Spark's parser needs them.
    whole = F.trim(_as_column(text))
    text = F.regexp_replace(
        F.regexp_replace(F.when(whole.rlike(_ISO), whole), "z$", "Z"), r"([T ]\d{2}:\d{2})(?=[Zz+-]|\s|$)", "$1:00"
    )
    # A string cast gives a zone-free epoch; a Python datetime literal would be zoned.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    # With an explicit offset the cast to an instant does not consult the session zone.
    instant_micros = F.unix_micros(text.try_cast("timestamp"))
    with_offset = F.timestamp_add("MICROSECOND", instant_micros, epoch)
    without_offset = text.try_cast("timestamp_ntz")
    return F.when(text.rlike(_WITH_OFFSET), with_offset).otherwise(without_offset)


def pattern_to_utc(text: Column | str, pattern: str) -> Column:
    """Parse wall-clock text with a Spark datetime ``pattern`` into ``TIMESTAMP_NTZ``.

    The text is read as UTC (an explicit ``+0000`` is appended), so the
    session time zone never enters; text that does not match gives NULL.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    instant = F.try_to_timestamp(F.concat(_as_column(text), F.lit(" +0000")), F.lit(pattern + " Z"))
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def on_or_after(date_col: Column | str, year: int) -> Column:
    """``date_col`` in ``year`` or later, as a range the Parquet scan can use."""
    return _as_column(date_col) >= F.lit(_dt.date(year, 1, 1))
