"""Text normalisation.

Exports arrive with padded, oddly cased values: tabs, no-break spaces and
trailing blanks are common. Spark's ``trim`` removes only the ASCII space, so
edge white space is removed with a Unicode-aware pattern instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from controlscope.functions.sqltext import ident, raw

# Unicode white space (Java's White_Space property) plus the ASCII
# information separators 0x1C-0x1F, which Python's str.strip also removes.
_EDGE_WS = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_sql(x: str) -> str:
    """SQL text of ``strip_ws`` over the SQL expression ``x``."""
    return f"regexp_replace({x}, {raw(_EDGE_WS)}, '')"


def norm_sql(x: str) -> str:
    """SQL text of ``norm`` over the SQL expression ``x``."""
    return f"lower({strip_sql(f'coalesce({x}, {chr(39)}{chr(39)})')})"


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode white space at both ends; null stays null."""
    if isinstance(c, str):
        return F.expr(strip_sql(ident(c)))
    return F.regexp_replace(c, _EDGE_WS, "")


def norm(c: Column | str) -> Column:
    """Null to empty, Unicode white space stripped at both ends, lower case.

    Never null and idempotent: ``norm(norm(x)) == norm(x)``.
    """
    if isinstance(c, str):
        return F.expr(norm_sql(ident(c)))
    return F.lower(strip_ws(F.coalesce(c, F.lit(""))))


def is_blank(c: Column | str) -> Column:
    """True when the value is null or only white space (never null)."""
    return norm(c) == F.lit("")
