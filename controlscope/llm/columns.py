"""Columns of any name."""

from pyspark.sql import DataFrame


def numbered(rows: DataFrame, *named: str) -> DataFrame:
    """``rows`` with a plain name for every column but those ``named``.

    Where Spark looks columns up by name, a dot or a backtick in it is taken for
    syntax. ``toDF`` gives the old names back at the end."""
    return rows.toDF(*[name if name in named else f"__column_{i}" for i, name in enumerate(rows.columns)])
