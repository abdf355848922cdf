"""Exact global ranking without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. Here
the table is range-partitioned and sorted by the full key, each row is tagged
with its partition and position, and the result is checkpointed so partition
boundaries stay fixed (a re-run of the range partitioner may draw different
boundaries). A tiny aggregate then gives each partition's row count; its
running total, one row per partition and therefore bounded by the partition
count, is broadcast back and added to each row's position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from controlscope.session import checkpoint_root

_POS = "_rank_pos"
_PART = "_rank_part"
_OFFSET = "_rank_offset"
# monotonically_increasing_id puts the partition index in the upper 31 bits
# and the record number within the partition in the lower 33 bits.
_RECORD_BITS = 33


def _ordered(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The table in order, kept, each row with its partition and place."""
    checkpoint_root(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn(_POS, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    return tagged.withColumn(_PART, F.shiftrightunsigned(F.col(_POS), _RECORD_BITS))


def _before(parts: DataFrame) -> DataFrame:
    """For each partition, the sum of ``_n`` over the partitions before it."""
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return parts.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))


def running_total(df: DataFrame, order: Sequence[Column], amount: str, total_col: str) -> DataFrame:
    """Add the sum of ``amount`` over all rows up to and including each one in
    ``order``, a total order. Every partition is summed by itself and raised by
    the sums of those before it."""
    with_part = _ordered(df, order)
    offsets = _before(with_part.groupBy(_PART).agg(F.sum(amount).alias("_n")))
    local = F.sum(amount).over(Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, 0))
    return with_part.withColumn("_local", local).join(F.broadcast(offsets), _PART).select(
        *[F.col(c) for c in df.columns], (F.col("_local") + F.col(_OFFSET)).alias(total_col)
    )


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                kind: str = "int") -> DataFrame:
    """Number rows 1..n in ``order``; the order must be a total order (end it
    with a unique key) for the numbering to be deterministic.

    The rank column, of type ``kind``, is put first, followed by the columns
    of ``df``.
    """
    with_part = _ordered(df, order)
    offsets = _before(with_part.groupBy(_PART).agg(F.count("*").alias("_n")))
    local = F.col(_POS).bitwiseAND(F.lit((1 << _RECORD_BITS) - 1))
    ranked = with_part.join(F.broadcast(offsets), _PART).select(
        (F.col(_OFFSET) + local + 1).cast(kind).alias(rank_col),
        *[F.col(c) for c in df.columns],
    )
    return ranked
