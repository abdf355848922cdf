"""Seeded, exact-size sampling without replacement.

``DataFrame.sample`` cannot give an exact size, and a pseudo-random draw on a
row stream depends on row order. Rows are instead ordered by the md5 of the
seed and a stable id, with a unique tie-break; the first k rows form the
sample, so the same inputs give the same rows under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from controlscope.operators.ranking import global_rank

# Leading hex digits of the hash that rows are counted by: 65,536 ranges.
RANGE_DIGITS = 4


def sample_target(population: int, override: int | None = None,
                  small: int = 24, medium_cap: int = 99,
                  medium_size: int = 25, large_size: int = 40) -> int:
    """Audit sample size for a population.

    A positive ``override`` is capped at the population; otherwise a
    population up to ``small`` is taken whole, up to ``medium_cap`` gives
    ``medium_size`` and anything larger gives ``large_size``.
    """
    if override is not None and override > 0:
        return min(int(override), population)
    if population <= small:
        return population
    if population <= medium_cap:
        return medium_size
    return large_size


def sample_target_column(population: Column, override: int | None = None) -> Column:
    """``sample_target`` of a column of populations."""
    if override is not None and override > 0:
        return F.least(F.lit(int(override)), population)
    sizes = [(n, sample_target(n)) for n in (25, 100)]  # from these populations on, a fixed size
    return F.when(population < sizes[0][0], population).when(population < sizes[1][0], sizes[0][1]).otherwise(sizes[1][1])


def hash_key(seed: int, key: Column) -> Column:
    """Sort key of a row in the seeded draw: md5 hex of ``seed:key``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))))


def hash_sample(df: DataFrame, k: int, seed: int, key: Column, tie: Column) -> DataFrame:
    """The ``k`` rows with the smallest seeded hash of ``key`` (ties by ``tie``).

    Rows are counted by the leading digits of their hash, at most 65,536
    counts. Ranges below the k-th row are taken whole, and only the range that
    holds it is ranked, so no task holds the sample, whatever its size."""
    if k <= 0:
        return df.limit(0)
    hashed = df.withColumn("_hash", hash_key(seed, key)).withColumn("_range", F.substring("_hash", 1, RANGE_DIGITS))
    below, edge = 0, None
    for row in sorted(hashed.groupBy("_range").count().collect()):
        if below + row["count"] > k:
            edge = row["_range"]
            break
        below += row["count"]
    if edge is None:
        return df
    whole = hashed.where(F.col("_range") < edge).select(*df.columns)
    if below == k:
        return whole
    ranked = global_rank(hashed.where(F.col("_range") == edge), [F.col("_hash").asc(), tie.asc()], rank_col="_draw")
    return whole.unionByName(ranked.where(F.col("_draw") <= k - below).select(*df.columns))
