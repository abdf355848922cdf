"""Lenient date and timestamp parsing for hand-edited exports.

Values are stripped first, then matched against a small set of layouts with a
regular expression; the captured parts go to ``try_make_timestamp_ntz``, which
returns null for impossible calendar dates such as 2026-02-30. Nothing here
depends on the session time zone: results are wall-clock ``timestamp_ntz``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from controlscope.functions.sqltext import raw
from controlscope.functions.text import _col, strip_ws

# ISO date with optional time and optional zone (the zone is dropped and the
# wall-clock time kept): 2026-05-20, 2026-5-2, 2026-05-20 08:15:00,
# 2026-05-20T08:15:00Z, 2026-05-20T08:15:00+02:00.
ISO_TIMESTAMP = (
    r"^(\d{4})-(\d{1,2})-(\d{1,2})"
    r"(?:[ T]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$"
)
# Date-only layouts.
ISO_DATE = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"
US_DATE_LONG_YEAR = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
US_DATE_SHORT_YEAR = r"^(\d{1,2})/(\d{1,2})/(\d{2})$"

# Two-digit years from 69 to 99 belong to the 1900s, the rest to the 2000s
# (the POSIX strptime pivot).
CENTURY_PIVOT = 69


def midnight(as_of: dt.date | Column) -> Column:
    """An audit's as-of date: a date, a time or a column that differs between
    populations. A date stands for its first moment."""
    return (as_of if isinstance(as_of, Column) else F.lit(as_of)).cast("timestamp_ntz")


def iso_date_text(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text of a date or timestamp, empty for null."""
    return F.coalesce(F.date_format(_col(c), "yyyy-MM-dd"), F.lit(""))


def whole_days_truncated(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("DAY", start, end).cast("int")


def whole_days_floored(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (toward minus infinity)."""
    secs = F.timestamp_diff("SECOND", start, end)
    return F.floor(secs / F.lit(86400)).cast("int")


# Table-level parsing ---------------------------------------------------------
#
# Parsing one value needs its stripped text, its layout and its digit runs.
# Computing them as separate, successive projections keeps each one evaluated
# once per row (Catalyst does not inline a non-trivial expression that is used
# several times), instead of repeating the regular expressions inside every
# branch of one large CASE.

_DIGITS = r"\d+"


def _layouts(date_only: bool) -> list[tuple[int, str]]:
    first = ISO_DATE if date_only else ISO_TIMESTAMP
    return [(1, first), (2, US_DATE_LONG_YEAR), (3, US_DATE_SHORT_YEAR)]


def _add_parsed(df: DataFrame, targets: dict[str, str], date_only: bool) -> DataFrame:
    names = list(targets.items())
    stripped = df.select("*", *[strip_ws(src).alias(f"_p{i}_s") for i, (_, src) in enumerate(names)])
    staged = []
    for i, _ in enumerate(names):
        s = f"`_p{i}_s`"
        kind = " ".join(f"WHEN {s} RLIKE {raw(p)} THEN {k}" for k, p in _layouts(date_only))
        staged.append(F.expr(f"CASE {kind} END").alias(f"_p{i}_k"))
        staged.append(F.expr(f"regexp_extract_all({s}, {raw(_DIGITS)}, 0)").alias(f"_p{i}_n"))
    parts = stripped.select("*", *staged)
    outs = []
    for i, (out, _) in enumerate(names):
        k, n = f"`_p{i}_k`", f"`_p{i}_n`"

        def num(j: int, n: str = n) -> str:
            return f"try_cast(try_element_at({n}, {j}) AS INT)"

        yy = num(3)
        short_year = f"(CASE WHEN {yy} >= {CENTURY_PIVOT} THEN {yy} + 1900 ELSE {yy} + 2000 END)"
        iso_time = "0, 0, 0" if date_only else f"coalesce({num(4)}, 0), coalesce({num(5)}, 0), coalesce({num(6)}, 0)"
        expr = (
            f"CASE {k} WHEN 1 THEN try_make_timestamp_ntz({num(1)}, {num(2)}, {num(3)}, {iso_time}) "
            f"WHEN 2 THEN try_make_timestamp_ntz({num(3)}, {num(1)}, {num(2)}, 0, 0, 0) "
            f"WHEN 3 THEN try_make_timestamp_ntz({short_year}, {num(1)}, {num(2)}, 0, 0, 0) END"
        )
        typ = "DATE" if date_only else "TIMESTAMP_NTZ"
        outs.append(F.expr(f"CAST({expr} AS {typ})").alias(out))
    temps = [c for i in range(len(names)) for c in (f"_p{i}_s", f"_p{i}_k", f"_p{i}_n")]
    return parts.select("*", *outs).drop(*temps)


def add_timestamps(df: DataFrame, targets: dict[str, str]) -> DataFrame:
    """Parse login, change or due timestamps into new columns
    (``{new_name: source_column}``); null where a value does not parse.

    Accepted after stripping: ``yyyy-M-d``, optionally followed by a space or
    ``T``, ``HH:mm:ss`` and a ``Z`` or numeric offset, ``M/d/yyyy`` and
    ``M/d/yy``. Only real calendar dates and clock times pass."""
    return _add_parsed(df, targets, date_only=False)


def add_dates(df: DataFrame, targets: dict[str, str]) -> DataFrame:
    """Parse date-only values (``yyyy-M-d``, ``M/d/yyyy``, ``M/d/yy``) into new
    columns; any other text, a time part or an impossible date gives null."""
    return _add_parsed(df, targets, date_only=True)
