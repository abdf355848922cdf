"""History of access over successive access exports.

Every accepted access file is a snapshot of all entitlements. Snapshots are
numbered in the order of their export; an unbroken run of numbers is one period
of access, from its grant to the first snapshot without it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from controlscope.functions.text import norm
from controlscope.operators.ranking import global_rank
from controlscope.session import checkpoint_root
from controlscope.sources import csv_exports
from controlscope.sources.tables import read_table

ENTITLEMENT = ("user_id", "system", "access_level")


def periods(held: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Periods of access from ``held`` (export_id and the entitlement) and
    ``snapshots`` (export_id, exported_at), one row per entitlement and
    unbroken run of snapshots. A window covers one entitlement, which has at
    most one row in each snapshot."""
    numbered = global_rank(snapshots, [F.col("exported_at").asc(), F.col("export_id").asc()], "_number", "bigint")
    place = F.row_number().over(Window.partitionBy(*ENTITLEMENT).orderBy("_number"))
    runs = (
        held.distinct().join(numbered.select("export_id", "_number"), "export_id")
        .withColumn("_run", F.col("_number") - place)
        .groupBy(*ENTITLEMENT, "_run").agg(F.min("_number").alias("_first"), F.count("*").alias("snapshots"))
    )
    first = numbered.select(F.col("_number").alias("_first"), F.col("export_id").alias("first_export_id"), F.col("exported_at").alias("granted_at"))
    after = numbered.select(F.col("_number").alias("_after"), F.col("exported_at").alias("removed_at"))
    return (
        runs.withColumn("_after", F.col("_first") + F.col("snapshots")).join(first, "_first").join(after, "_after", "left")
        .select(*ENTITLEMENT, "first_export_id", "granted_at", "removed_at", "snapshots")
    )


def history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of access in all accepted access exports. Files are parsed once
    and checkpointed; a file without records is a snapshot too."""
    checkpoint_root(spark)
    received = read_table(spark, folder, "raw_exports").where("kind = 'access'")
    accepted = csv_exports.accepted_files(csv_exports.parse_files(received)).checkpoint(eager=True)
    held = csv_exports.records_of_kind(accepted, "access", accepted_only=False).select(
        "export_id", *[norm(c).alias(c) for c in ENTITLEMENT]
    ).where("user_id <> '' and system <> ''")
    snapshots = received.select("export_id", "exported_at").join(accepted.select("export_id"), "export_id", "left_semi")
    return periods(held, snapshots)
