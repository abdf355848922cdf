"""Connected components of a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from controlscope.session import new_output_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b, of any type with an order) with the
    smallest node of its component: (node, component).

    Labels are passed along the edges, and every node then jumps to the label of
    its label, so paths are halved each time. Each pass is written to shared
    storage; only a count goes through the driver."""
    spark, folder = edges.sparkSession, new_output_folder(edges.sparkSession, "components")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    both = kept(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct(), "edges")
    labels, step, changed = kept(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component")), "0"), 0, True
    while changed:
        step += 1
        heard = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("_heard"))
        passed = labels.join(heard, "node").select("node", F.least("component", "_heard").alias("_near"), F.col("component").alias("_before"))
        further = labels.select(F.col("node").alias("_near"), F.col("component").alias("_far"))
        labels = kept(passed.join(further, "_near").select("node", F.least("_near", "_far").alias("component"), (F.least("_near", "_far") < F.col("_before")).alias("_changed")), str(step))
        changed = not labels.where("_changed").isEmpty()
        labels = labels.drop("_changed")
    return labels
