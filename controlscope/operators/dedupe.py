"""Groups of repeated keys, represented by their first row.

Counts and lowest order values are hash aggregates, collapsed by every map
task before the shuffle, so a key holding a third of the table still ships one
row per task. Only the few winning rows are then joined back to their columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    carry: Sequence[str],
    count_col: str = "record_count",
    min_count: int = 1,
) -> DataFrame:
    """One row per key group with at least ``min_count`` rows: the keys, the
    ``carry`` columns of the row with the lowest ``order_col``, and the group
    size. Null keys form their own group (null equals null). ``order_col`` must
    be unique within a group."""
    first = df.groupBy(*keys).agg(F.count("*").alias(count_col), F.min(order_col).alias("_first"))
    if min_count > 1:
        first = first.where(F.col(count_col) >= min_count)
    named = first.select(*[F.col(k).alias(f"_key_{k}") for k in keys], count_col, "_first")
    found = F.col(order_col) == F.col("_first")
    for k in keys:
        found &= F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    return df.join(named, found).select(*keys, count_col, *[c for c in carry if c not in keys])
