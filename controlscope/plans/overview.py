"""Cross-area views: every finding of the four audit areas in one table, a
one-line-per-area overview, severity counts, and audits of received export
files where each file is its own population."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from controlscope.operators.fanout import fan_out
from controlscope.plans import access, changes, receivables, risks
from controlscope.sources import csv_exports
from controlscope.sources.tables import read_table

AREAS = ("access", "receivables", "changes", "risks")
UNION_COLUMNS = ("area", "row_id", "subject", "finding_type", "severity")


@dataclass(frozen=True)
class AuditConfig:
    """Audit parameters of the four areas."""

    access: access.AccessConfig = access.AccessConfig()
    receivables: receivables.AgingConfig = receivables.AgingConfig()
    changes: changes.ChangeConfig = changes.ChangeConfig()
    risks: risks.RiskConfig = risks.RiskConfig()


def _area_findings(spark: SparkSession, folder: str, cfg: AuditConfig, customers: bool) -> dict[str, DataFrame]:
    acc = access.findings(read_table(spark, folder, access.TABLE), cfg.access)
    aged = receivables.prepared(read_table(spark, folder, receivables.TABLE), cfg.receivables)
    if customers:
        ar = receivables.exceptions(aged, receivables.kept_rollup(aged), cfg.receivables)
    else:
        ar = receivables.invoice_findings(aged, cfg.receivables)
    ch = changes.exceptions(changes.prepare(read_table(spark, folder, changes.TABLE)), cfg.changes)
    rk = risks.exceptions(risks.score(read_table(spark, folder, risks.TABLE), cfg.risks), cfg.risks)
    return {"access": acc, "receivables": ar, "changes": ch, "risks": rk}


def findings_union(spark: SparkSession, folder: str, cfg: AuditConfig = AuditConfig(), customers: bool = True) -> DataFrame:
    """All findings of the four areas with a common subject and severity.
    Without ``customers``, findings about whole customers are left out and no
    roll-up of them is made."""
    f = _area_findings(spark, folder, cfg, customers)
    parts = [
        f["access"].select(F.lit("access").alias("area"), "row_id", F.col("user_id").alias("subject"),
                           "finding_type", F.col("risk_rating").alias("severity")),
        f["receivables"].select(
            F.lit("receivables").alias("area"), "row_id",
            F.when(F.col("row_id").isNull(), F.col("customer")).otherwise(F.col("invoice_number")).alias("subject"),
            "finding_type", F.col("risk_rating").alias("severity")),
        f["changes"].select(F.lit("changes").alias("area"), "row_id", F.col("change_id").alias("subject"),
                            F.col("exception_type").alias("finding_type"), F.col("risk_rating").alias("severity")),
        f["risks"].select(F.lit("risks").alias("area"), "row_id", F.col("risk_id").alias("subject"),
                          F.col("exception_type").alias("finding_type"), "severity"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def overview(spark: SparkSession, folder: str) -> DataFrame:
    """One row per area: input rows, findings by severity, distinct subjects."""
    union = findings_union(spark, folder)
    sev = F.col("severity")
    per_area = union.groupBy("area").agg(
        F.count("*").alias("findings"),
        *[F.count_if(sev == s).alias(s.lower()) for s in ("Critical", "High", "Medium", "Low")],
        F.count_distinct("subject").alias("subjects"),
    )
    tables = {"access": access.TABLE, "receivables": receivables.TABLE,
              "changes": changes.TABLE, "risks": risks.TABLE}
    inputs = None
    for area, table in tables.items():
        part = read_table(spark, folder, table).agg(F.count("*").alias("input_rows")).select(
            F.lit(area).alias("area"), "input_rows")
        inputs = part if inputs is None else inputs.unionByName(part)
    zero = F.lit(0).cast("bigint")
    return inputs.join(per_area, "area", "left").select(
        "area", "input_rows",
        *[F.coalesce(F.col(c), zero).cast("bigint").alias(c)
          for c in ("findings", "critical", "high", "medium", "low", "subjects")],
    )


def severity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Findings per (area, severity); zero counts are omitted."""
    return findings_union(spark, folder).groupBy("area", "severity").agg(F.count("*").alias("n"))


def row_rule_findings(spark: SparkSession, folder: str) -> DataFrame:
    """The generic fan-out applied to every area's row rules: one row per
    (input row, firing rule) with its message."""
    acc = access.classify(read_table(spark, folder, access.TABLE))
    aged = receivables.prepared(read_table(spark, folder, receivables.TABLE))
    ch = changes.prepare(read_table(spark, folder, changes.TABLE))
    rk = risks.score(read_table(spark, folder, risks.TABLE))
    parts = [
        fan_out(acc, access.rules(), [F.lit("access").alias("area"), "row_id"], severity_col="severity"),
        fan_out(aged, receivables.invoice_rules(), [F.lit("receivables").alias("area"), "row_id"],
                severity_col="severity"),
        fan_out(ch, changes.rules(), [F.lit("changes").alias("area"), "row_id"], severity_col="severity"),
        fan_out(rk, risks.rules(), [F.lit("risks").alias("area"), "row_id"], severity_col="severity"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def findings_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Audit every accepted export file as its own population and count its
    findings by severity (row_id is the record number in the file)."""
    parsed = csv_exports.parse_files(read_table(spark, folder, "raw_exports"))
    # Parse once: the accepted files are checkpointed (reliable, in the
    # session's checkpoint folder) and the four audits read that.
    accepted = csv_exports.accepted_files(parsed).checkpoint(eager=True)
    key = ["export_id"]

    def recs(kind: str) -> DataFrame:
        return csv_exports.records_of_kind(accepted, kind, accepted_only=False).withColumnRenamed(
            "record_no", "row_id")

    acc = access.findings(recs("access"), keys=key).select(
        "export_id", F.lit("access").alias("kind"), F.col("risk_rating").alias("severity"))
    aged = receivables.aged(receivables.open_items(receivables.normalize(recs("receivables"), keys=key)))
    ar = receivables.exceptions(aged, receivables.rollup(aged, keys=key), keys=key).select(
        "export_id", F.lit("receivables").alias("kind"), F.col("risk_rating").alias("severity"))
    ch = changes.exceptions(changes.prepare(recs("changes")), keys=key).select(
        "export_id", F.lit("changes").alias("kind"), F.col("risk_rating").alias("severity"))
    rk = risks.exceptions(risks.score(recs("risks")), keys=key).select(
        "export_id", F.lit("risks").alias("kind"), "severity")
    return (
        acc.unionByName(ar).unionByName(ch).unionByName(rk)
        .groupBy("export_id", "kind", "severity").agg(F.count("*").alias("n"))
    )
