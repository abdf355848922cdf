"""Audit of the IT general controls over whole populations.

Four controls are tested with the rules of the access, change and risk audits:
leaver access, multi-factor authentication, the change process and the
governance of risks. A row that breaks several rules of a control is one
exception of it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from controlscope.plans import access, changes, risks
from controlscope.plans.overview import AuditConfig


@dataclass(frozen=True)
class Control:
    finding_id: str
    title: str
    severity: str
    control_area: str
    rules: tuple[str, ...]
    criteria: tuple[tuple[str, str], ...]  # framework and its criterion


# Findings of the controls audit and the framework criteria they rest on.
CONTROLS = (
    Control("F-001", "Terminated users retained active access", "Critical", "Access Management",
            (access.TERMINATED,), (("NIST", "AC-2"), ("SOC 2", "CC6.2"), ("COBIT", "DSS05"))),
    Control("F-002", "MFA not enforced for privileged and sensitive-system access", "Critical", "Access Management",
            (access.MFA_SENSITIVE,), (("NIST", "IA-2"), ("NIST", "AC-6"), ("SOC 2", "CC6.1"), ("SOC 2", "CC6.6"))),
    Control("F-003", "Change management records contain approval, testing, and SOD exceptions", "High", "Change Management",
            (changes.MISSING_APPROVAL, changes.BEFORE_APPROVAL, changes.NOT_TESTED, changes.SOD_REQUESTER, changes.SOD_APPROVER),
            (("NIST", "CM-3"), ("SOC 2", "CC7.1"), ("COBIT", "BAI06"))),
    Control("F-004", "Risk remediation governance is incomplete", "High", "Risk Governance",
            (risks.OVERDUE, risks.NO_OWNER, risks.NO_CONTROLS), (("NIST", "RA-5"), ("NIST", "SI-2"), ("COBIT", "APO12"))),
)


def exceptions(grants: DataFrame, log: DataFrame, scored: DataFrame, cfg: AuditConfig = AuditConfig()) -> DataFrame:
    """The exceptions behind each finding: finding_id, row_id, subject,
    exception_type, severity, detail, recommendation. Each table is read once,
    without a shuffle. ``scored`` is the risk register, scored with the same
    parameters."""
    wanted = [rule for control in CONTROLS for rule in control.rules]
    found = access.row_findings(access.classify(grants, cfg.access), cfg.access, only=wanted).select(
        "row_id", F.col("user_id").alias("subject"), F.col("finding_type").alias("exception_type"),
        F.col("risk_rating").alias("severity"), F.col("description").alias("detail"), "recommendation",
    ).unionByName(changes.exceptions(changes.prepare(log), cfg.changes, only=wanted).select(
        "row_id", F.col("change_id").alias("subject"), "exception_type", F.col("risk_rating").alias("severity"), "detail", "recommendation",
    )).unionByName(risks.exceptions(scored, cfg.risks, only=wanted).select(
        "row_id", F.col("risk_id").alias("subject"), "exception_type", "severity", "detail", "recommendation",
    ))
    finding = F.lit(None).cast("string")
    for control in CONTROLS:
        finding = F.when(F.col("exception_type").isin(*control.rules), control.finding_id).otherwise(finding)
    return found.select(finding.alias("finding_id"), "*")


def register(found: DataFrame, grants: DataFrame, log: DataFrame, scored: DataFrame) -> DataFrame:
    """A row for each control: rows tested, distinct rows with an exception and
    the conclusion."""
    controls = found.sparkSession.createDataFrame(
        [(c.finding_id, c.title, c.severity, c.control_area) for c in CONTROLS],
        "finding_id string, title string, severity string, control_area string",
    )
    tested = None
    for area, rows in (("Access Management", grants), ("Change Management", log), ("Risk Governance", scored)):
        part = rows.agg(F.count("*").alias("tested")).select(F.lit(area).alias("control_area"), "tested")
        tested = part if tested is None else tested.unionByName(part)
    broken = found.select("finding_id", "row_id").distinct().groupBy("finding_id").agg(F.count("*").alias("_broken"))
    broken_rows = F.coalesce("_broken", F.lit(0)).cast("bigint")
    return controls.join(tested, "control_area").join(broken, "finding_id", "left").select(
        "finding_id", "title", "severity", "control_area", "tested", broken_rows.alias("exceptions"),
        F.when(broken_rows > 0, "Exception noted").otherwise("Effective").alias("conclusion"),
    )


def framework_mapping(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(c.finding_id, framework, criterion) for c in CONTROLS for framework, criterion in c.criteria],
        "finding_id string, framework string, criterion string",
    )


def remediation_tracker(found: DataFrame) -> DataFrame:
    """One open item per exception; owner and due date are for management to
    fill in."""
    return found.select(
        "finding_id", "row_id", "subject", "exception_type", "severity", "recommendation",
        F.lit("Open").alias("status"), F.lit(None).cast("string").alias("owner"), F.lit(None).cast("date").alias("due_date"),
    )


def _tested_sql(finding: int, population: str, statements: list[str]) -> str:
    control = CONTROLS[finding]
    rows = " UNION ".join(f"SELECT row_id FROM ({s})" for s in statements)
    return f"""SELECT '{control.finding_id}' AS finding_id, '{control.title}' AS title, '{control.severity}' AS severity,
  '{control.control_area}' AS control_area, (SELECT count(*) FROM {population}) AS tested, count(*) AS exceptions,
  CASE WHEN count(*) > 0 THEN 'Exception noted' ELSE 'Effective' END AS conclusion FROM ({rows})"""


# DuckDB statement of the findings register, used as a check in the tests.
REGISTER_SQL = " UNION ALL ".join([
    _tested_sql(0, "access_grants", [access.TERMINATED_SQL]),
    _tested_sql(1, "access_grants", [access.MFA_SENSITIVE_SQL]),
    _tested_sql(2, "change_log", [
        changes.MISSING_APPROVAL_SQL, changes.BEFORE_APPROVAL_SQL, changes.NOT_TESTED_SQL, changes.SOD_REQUESTER_SQL, changes.SOD_APPROVER_SQL]),
    _tested_sql(3, f"({risks.VALID_ROWS_SQL})", [risks.OVERDUE_SQL, risks.NO_OWNER_SQL, risks.NO_CONTROLS_SQL]),
])
