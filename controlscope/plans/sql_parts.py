"""DuckDB SQL fragments used to state, independently of the Spark code, what
the queries return. The statements built from them read the raw tables as
views named after the tables (``access_grants``, ``ar_invoices``,
``change_log``, ``risk_register``) and serve as checks in the tests."""

from __future__ import annotations

# White space removed at both ends of text: the characters Python's
# str.strip removes (tab, line breaks, information separators, space, NEL,
# no-break space and the Unicode space separators).
WS = r"[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
AS_OF_TS = "TIMESTAMP '2026-06-30 00:00:00'"
AS_OF_DATE = "DATE '2026-06-30'"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def norm(x: str) -> str:
    return f"lower({strip(f'coalesce({x}, {chr(39)}{chr(39)})')})"


def ts(x: str) -> str:
    """Lenient timestamp: ISO date with optional time and zone, or US dates."""
    s = strip(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, "
        r"'\d{4}-\d{1,2}-\d{1,2}(?:[ T]\d{2}:\d{2}:\d{2}(?:Z|[+-]\d{2}(?::?\d{2})?)?)?') "
        f"THEN try_strptime(regexp_extract({s}, "
        r"'^(\d{4}-\d{1,2}-\d{1,2})', 1) || ' ' || "
        f"coalesce(nullif(regexp_extract({s}, "
        r"'[ T](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00'), '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({s}, "
        r"'\d{1,2}/\d{1,2}/\d{4}') "
        f"THEN try_strptime({s}, '%m/%d/%Y') "
        f"WHEN regexp_full_match({s}, "
        r"'\d{1,2}/\d{1,2}/\d{2}') "
        f"THEN try_strptime({s}, '%m/%d/%y') END)"
    )


def date(x: str) -> str:
    """Date only: yyyy-M-d, M/d/yyyy or M/d/yy; anything else null."""
    s = strip(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, "
        r"'\d{4}-\d{1,2}-\d{1,2}') "
        f"THEN CAST(try_strptime({s}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({s}, "
        r"'\d{1,2}/\d{1,2}/\d{4}') "
        f"THEN CAST(try_strptime({s}, '%m/%d/%Y') AS DATE) "
        f"WHEN regexp_full_match({s}, "
        r"'\d{1,2}/\d{1,2}/\d{2}') "
        f"THEN CAST(try_strptime({s}, '%m/%d/%y') AS DATE) END)"
    )


def amount(x: str) -> str:
    """Accounting amount to DECIMAL(18,2); unreadable values are 0."""
    t = f"replace(replace({strip(x)}, '$', ''), ',', '')"
    return (
        f"CAST(CASE WHEN regexp_full_match({t}, "
        r"'\((\d+(\.\d*)?|\.\d+)\)') "
        f"THEN -round(CAST(regexp_extract({t}, "
        r"'^\((.*)\)$', 1) AS DECIMAL(38,18)), 2) "
        f"WHEN regexp_full_match({t}, "
        r"'[+-]?(\d+(\.\d*)?|\.\d+)') "
        f"THEN round(CAST({t} AS DECIMAL(38,18)), 2) ELSE 0 END AS DECIMAL(18,2))"
    )


def number(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_full_match({s}, " r"'[+-]?(\d+(\.\d*)?|\.\d+)') " f"THEN CAST({s} AS DOUBLE) END)"


def rating(x: str) -> str:
    return (
        f"(CASE WHEN {x} BETWEEN 1 AND 4 THEN 'Low' WHEN {x} BETWEEN 5 AND 9 THEN 'Medium' "
        f"WHEN {x} BETWEEN 10 AND 19 THEN 'High' WHEN {x} BETWEEN 20 AND 25 THEN 'Critical' "
        f"ELSE 'Unknown' END)"
    )


def iso(x: str) -> str:
    return f"coalesce(strftime({x}, '%Y-%m-%d'), '')"
