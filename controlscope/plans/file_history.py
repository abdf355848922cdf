"""What successive exports of the same kind tell together.

The accepted files of a kind are full snapshots in the order of their export.
From them follow how long findings stayed open, whether leavers lost their access
in time, and how many users had findings in any period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from controlscope.functions.text import norm
from controlscope.operators.ranking import global_rank
from controlscope.plans import access, receivables, risks
from controlscope.plans.file_audits import KEYS, FileAuditConfig, accepted, records
from controlscope.session import new_output_folder
from controlscope.sources.tables import read_table

SEVERITIES = ("Critical", "High", "Medium", "Low")  # worst first
TRACKED = ("access", "receivables", "risks")
SKETCH_BITS = 14  # of distinct-count sketches: a standard error below 1 %


def snapshots(files: DataFrame) -> DataFrame:
    """Files numbered by kind, then in the order of their export: kind, number,
    export_id, exported_at."""
    order = [F.col(c).asc() for c in ("kind", "exported_at", "export_id")]
    return global_rank(files.select("kind", "export_id", "exported_at"), order, "number", "bigint")


def findings(files: DataFrame, kind: str, cfg: FileAuditConfig = FileAuditConfig()) -> DataFrame:
    """kind, export_id, subject, finding_type and severity of every finding of
    one kind of files, each file audited alone."""
    rows, own = records(files, kind), cfg.of(kind)
    if kind == "access":
        found, columns = access.findings(rows, own, KEYS), ("user_id", "finding_type", "risk_rating")
    elif kind == "receivables":
        aged = receivables.aged(receivables.open_items(receivables.normalize(rows, KEYS)), own)
        found, columns = receivables.exceptions(aged, receivables.rollup(aged, KEYS), own, KEYS), ("_subject", "finding_type", "risk_rating")
        found = found.withColumn("_subject", F.when(F.col("row_id").isNull(), F.col("customer")).otherwise(F.col("invoice_number")))
    else:
        found, columns = risks.exceptions(risks.score(rows, own), own, keys=KEYS), ("risk_id", "exception_type", "severity")
    return found.select(F.lit(kind).alias("kind"), "export_id", *[F.col(c).alias(name) for c, name in zip(columns, ("subject", "finding_type", "severity"))])


def track_findings(found: DataFrame, numbered: DataFrame) -> DataFrame:
    """One row per finding and unbroken run of files that have it, from its
    first file to the first one without it. Findings are told apart by subject,
    whatever its case and edge white space; those without a subject are left
    out. ``severity`` is the worst one in the run's last file."""
    finding = ["kind", "subject", "finding_type"]
    worst = F.array_position(F.array(*map(F.lit, SEVERITIES)), F.col("severity"))
    named = found.withColumn("subject", norm("subject")).where(~F.col("subject").isin("", receivables.UNKNOWN_INVOICE.lower()))
    place = F.row_number().over(Window.partitionBy(*finding).orderBy("number"))
    runs = (
        named.groupBy(*finding, "export_id").agg(F.min(worst).alias("_worst"))
        .join(numbered.select("export_id", "number"), "export_id").withColumn("_run", F.col("number") - place)
        .groupBy(*finding, "_run").agg(F.min("number").alias("number"), F.count("*").alias("exports"), F.max_by("_worst", "number").alias("_worst"))
    )
    first = numbered.select("number", F.col("export_id").alias("first_export_id"), F.col("exported_at").alias("opened_at"))
    after = numbered.select("kind", F.col("number").alias("_after"), F.col("exported_at").alias("closed_at"))
    return runs.withColumn("_after", F.col("number") + F.col("exports")).join(first, "number").join(after, ["kind", "_after"], "left").select(
        *finding, "first_export_id", F.element_at(F.array(*map(F.lit, SEVERITIES)), F.col("_worst").cast("int")).alias("severity"), "opened_at", "closed_at", "exports",
    )


def leaver_access(held: DataFrame, numbered: DataFrame, hours: int = 24) -> DataFrame:
    """Whether users who left lost each access within ``hours``.

    ``held`` has export_id, user_id, system and is_terminated. A user leaves with
    the first file that calls them terminated and returns with one that names
    them without doing so. One row per departure and system still held from
    then on; a file's systems of one user are gathered, which one file bounds."""
    user = Window.partitionBy("user_id").orderBy("number")
    states = (
        held.groupBy("export_id", "user_id").agg(F.bool_or("is_terminated").alias("gone"), F.collect_set("system").alias("systems"))
        .join(numbered.select("export_id", "number"), "export_id")
        .withColumn("_leaves", F.col("gone") & ~F.coalesce(F.lag("gone").over(user), F.lit(False)))
        .withColumn("_left", F.max(F.when(F.col("_leaves"), F.col("number"))).over(user))
        .where("gone")
    )
    kept = states.select("user_id", "_left", "number", F.explode("systems").alias("system")).groupBy("user_id", "system", "_left").agg(F.max("number").alias("_last"))
    at = lambda number, **names: numbered.select(F.col("number").alias(number), *[F.col(c).alias(name) for c, name in names.items()])
    dated = (
        kept.withColumn("_next", F.col("_last") + 1).join(at("_left", export_id="left_export_id", exported_at="left_at"), "_left")
        .join(at("_last", exported_at="last_held_at"), "_last").join(at("_next", exported_at="next_export_at"), "_next", "left")
    )
    limit = F.col("left_at") + F.make_dt_interval(hours=F.lit(hours))
    result = F.when(F.col("last_held_at") > limit, "Exception noted").when(F.col("next_export_at") <= limit, "Effective").otherwise("Not evidenced")
    return dated.select("user_id", "system", "left_export_id", "left_at", "last_held_at", "next_export_at", result.alias("result"))


def _month() -> Column:
    return F.trunc(F.col("exported_at").cast("date"), "month").alias("month")


def user_sketches(found: DataFrame, files: DataFrame) -> DataFrame:
    """For each file, a sketch of the distinct users with findings, null if there
    are none: export_id, month, users. Sketches of any files can be merged."""
    users = found.select("export_id", norm("subject").alias("user")).where("user <> ''")
    sketches = users.groupBy("export_id").agg(F.hll_sketch_agg("user", F.lit(SKETCH_BITS)).alias("users"))
    return files.select("export_id", _month()).join(sketches, "export_id", "left")


def users_by_period(sketches: DataFrame) -> DataFrame:
    """Estimated distinct users of every period between two months that have
    files. Sketches are merged by month first, so only months are combined."""
    months = sketches.groupBy("month").agg(F.when(F.count("users") > 0, F.hll_union_agg("users")).alias("users"))
    first, last = months.select(F.col("month").alias("first_month")), months.select(F.col("month").alias("last_month"))
    periods = first.join(F.broadcast(last), F.col("first_month") <= F.col("last_month"))
    return periods.join(F.broadcast(months), F.col("month").between(F.col("first_month"), F.col("last_month"))).groupBy("first_month", "last_month").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users")), F.lit(0)).cast("double").alias("users")
    )


# Table-level entry points: (spark, folder holding the export tables).

def _received(spark: SparkSession, folder: str, kinds: tuple[str, ...]) -> DataFrame:
    return accepted(read_table(spark, folder, "raw_exports").where(F.col("kind").isin(*kinds)))


def finding_tracker_job(spark: SparkSession, folder: str) -> DataFrame:
    """Access, receivables and risk findings followed through all exports."""
    files = _received(spark, folder, TRACKED)
    found = findings(files, TRACKED[0])
    for kind in TRACKED[1:]:
        found = found.unionByName(findings(files, kind))
    return track_findings(found, snapshots(files))


def leaver_removal_job(spark: SparkSession, folder: str) -> DataFrame:
    """Leavers' remaining access in all access exports."""
    files = _received(spark, folder, ("access",))
    held = records(files, "access").select("export_id", norm("user_id").alias("user_id"), norm("system").alias("system"), (norm("status") == "terminated").alias("is_terminated"))
    return leaver_access(held.where("user_id <> '' and system <> ''"), snapshots(files))


def affected_users_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store a sketch of the affected users of every access export, and answer
    all periods from what was stored."""
    files, stored = _received(spark, folder, ("access",)), new_output_folder(spark, "affected-users")
    user_sketches(findings(files, "access"), files).write.parquet(stored)
    return users_by_period(spark.read.parquet(stored))
