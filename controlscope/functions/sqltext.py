"""Spark SQL text for the column helpers.

Building a long expression from chained ``Column`` calls costs one py4j round
trip per call; for a column given by name the helpers instead emit one SQL
expression, parsed once on the JVM side. Patterns are written as raw SQL
string literals (``r'...'``) so backslashes reach the regex engine unchanged.
"""

from __future__ import annotations


def raw(pattern: str) -> str:
    """A raw SQL string literal holding ``pattern`` (no single quotes)."""
    if "'" in pattern:
        raise ValueError("pattern must not contain a single quote")
    return "r'" + pattern + "'"


def lit(text: str) -> str:
    """A plain SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
