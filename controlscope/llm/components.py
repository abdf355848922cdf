"""Connected components of a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from controlscope.session import new_output_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b: bigint) with the smallest node of
    its component: (node, component).

    Each round links a node's larger neighbours, then its smaller ones, to
    its smallest neighbour, until every component is a star. Rounds are
    written to shared storage, so lineage stays short and nothing passes
    through the driver but a checksum."""
    spark, folder = edges.sparkSession, new_output_folder(edges.sparkSession, "components")

    def least(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))

    def written(pairs: DataFrame, n: int) -> tuple[DataFrame, tuple]:
        pairs.write.parquet(f"{folder}/{n}")
        back = spark.read.parquet(f"{folder}/{n}")
        return back, tuple(back.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    star, before = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), 0)
    rounds = 0
    while True:
        rounds += 1
        both = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(least(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = large.join(least(large), "a")
        star, now = written(small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a <> b").distinct(), rounds)
        if now == before:
            break
        before = now
    return star.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(star.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
