"""Uniform shuffle of a table into shards of exactly even size.

How many rows each partition sends to each shard is drawn beforehand, from the
distribution that a uniform shuffle would give: a matrix with fixed row sums
(the partitions) and column sums (the shards), drawn one hypergeometric number
after the other. Partitions permute their rows, deal them out by these counts,
and the shards permute what they receive. Only the matrix passes through the
driver; it has a row per partition.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from controlscope.llm.columns import numbered
from controlscope.session import new_output_folder

_RECORD_BITS = 33  # of monotonically_increasing_id, below the partition's number


def draw_hypergeometric(random: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """Good items among ``sample`` drawn without replacement. The range within
    some 12 standard deviations of the mode is inverted, which is exact to
    rounding and stands populations of any size."""
    total = good + bad
    low, high = max(0, sample - bad), min(good, sample)
    if low == high:
        return low
    mode = (sample + 1) * (good + 1) // (total + 2)
    spread = 16 + int(12 * (sample * (good / total) * (bad / total)) ** 0.5)
    k = np.arange(max(low, mode - spread), min(high, mode + spread) + 1, dtype=np.float64)
    steps = np.log(good - k[:-1]) + np.log(sample - k[:-1]) - np.log(k[:-1] + 1) - np.log(bad - sample + k[:-1] + 1)
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(logs - logs.max()))
    return int(k[np.searchsorted(chances, random.random() * chances[-1], side="right")])


def communication_matrix(partitions: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard, for given sizes of both."""
    random, room, matrix = np.random.default_rng(seed), list(shards), []
    for size in partitions:
        rest, left, row = sum(room), size, []
        for free in room:
            rest -= free
            row.append(draw_hypergeometric(random, free, rest, left))
            left -= row[-1]
        room = [free - sent for free, sent in zip(room, row, strict=True)]
        matrix.append(row)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 42, block_rows: int = 100_000) -> DataFrame:
    """Deal all rows into ``shards`` shards whose sizes differ by one at most.

    Every assignment is equally likely. Adds ``shard`` (from 0) and ``slot``
    (the place in the shard, from 0, without gaps); columns that had these
    names are replaced. Rows may be null or equal in any column. A shard is
    numbered in blocks of about ``block_rows`` rows, so none is sorted by one
    task. The table is written once to shared storage in its permuted order,
    which fixes the partitions that the counts were drawn for; pass the columns
    that the shards need and no more.
    """
    spark = rows.sparkSession
    folder = new_output_folder(spark, "permuted")
    names = rows.drop("shard", "slot").columns
    kept = numbered(rows.drop("shard", "slot"))
    kept.withColumn("__key", F.rand(seed)).sortWithinPartitions("__key").drop("__key").withColumn("__row", F.monotonically_increasing_id()).write.parquet(folder)
    written = spark.read.parquet(folder).withColumn("__part", F.shiftrightunsigned("__row", _RECORD_BITS))
    sizes = sorted(tuple(r) for r in written.groupBy("__part").count().collect())
    total = sum(n for _, n in sizes)
    matrix = communication_matrix([n for _, n in sizes], [total // shards + (s < total % shards) for s in range(shards)], seed)
    ends = [(part, [int(n) for n in np.cumsum(row)]) for (part, _), row in zip(sizes, matrix, strict=True)]
    counts = spark.createDataFrame(ends, "__part bigint, __ends array<bigint>")

    place = F.col("__row").bitwiseAND(F.lit((1 << _RECORD_BITS) - 1))
    blocks = total // shards // block_rows + 1
    dealt = (
        written.join(F.broadcast(counts), "__part")  # a row per partition
        .withColumn("shard", F.size(F.filter("__ends", lambda end: end <= place)))
        .withColumn("__draw", F.xxhash64("__row", F.lit(seed)))
        .withColumn("__block", F.pmod(F.shiftright("__draw", 20), F.lit(blocks)))
    )
    before = Window.partitionBy("shard").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "__block").count().select("shard", "__block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    within = F.row_number().over(Window.partitionBy("shard", "__block").orderBy("__draw", "__row"))
    return dealt.withColumn("__place", within).join(starts, ["shard", "__block"]).select(*kept.columns, "shard", F.col("__start") + F.col("__place") - 1).toDF(*names, "shard", "slot")
