"""Accounting amounts and numeric scales.

Money is exact: text is cleansed with regular expressions and cast to
``decimal(18,2)``; no float ever holds a balance.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from controlscope.functions.sqltext import ident, raw
from controlscope.functions.text import _col, strip_sql, strip_ws

MONEY = "decimal(18,2)"
# An unsigned decimal number: 12, 12., 12.5, .5
_UNSIGNED = r"(?:\d+(?:\.\d*)?|\.\d+)"
PARENTHESISED = r"^\((" + _UNSIGNED + r")\)$"
SIGNED = r"^[+-]?" + _UNSIGNED + r"$"


def parse_amount(c: Column | str) -> Column:
    """Cleanse an accounting amount to ``decimal(18,2)``.

    The text is stripped, every ``$`` and comma removed, ``(x)`` read as
    ``-x``, otherwise a plain signed decimal; rounded half away from zero to
    cents. Anything else (null, blank, ``abc``, ``NaN``, ``inf``, ``1_000``,
    ``(-5)``) is 0.00.
    """
    if isinstance(c, str):
        t = f"regexp_replace({strip_sql(ident(c))}, '[$,]', '')"
        number = (
            f"CASE WHEN {t} RLIKE {raw(PARENTHESISED)} "
            f"THEN concat('-', regexp_extract({t}, {raw(PARENTHESISED)}, 1)) "
            f"WHEN {t} RLIKE {raw(SIGNED)} THEN {t} END"
        )
        return F.expr(
            f"coalesce(try_cast(round(try_cast({number} AS DECIMAL(38,18)), 2) AS {MONEY}), "
            f"CAST(0 AS {MONEY}))"
        )
    t = F.regexp_replace(strip_ws(_col(c)), r"[$,]", "")
    number = (
        F.when(t.rlike(PARENTHESISED), F.concat(F.lit("-"), F.regexp_extract(t, PARENTHESISED, 1)))
        .when(t.rlike(SIGNED), t)
    )
    exact = number.try_cast("decimal(38,18)")
    cents = F.round(exact, 2).try_cast(MONEY)
    return F.coalesce(cents, F.lit(0).cast(MONEY))


def parse_number(c: Column | str) -> Column:
    """Read stripped text as a decimal number (``4.0`` and ``2.5`` pass);
    anything else, blank and null give null."""
    if isinstance(c, str):
        s = strip_sql(ident(c))
        return F.expr(f"CASE WHEN {s} RLIKE {raw(SIGNED)} THEN try_cast({s} AS DOUBLE) END")
    s = strip_ws(_col(c))
    return F.when(s.rlike(SIGNED), s.try_cast("double"))
