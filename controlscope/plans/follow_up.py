"""Follow-up of findings: what reviewers decided, and whether it still holds.

Reviewers answer findings by area, row and finding label. Of several answers to
one finding the latest decides. Access findings are shown with their answer,
and findings called remediated are tested again on today's data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from controlscope.functions.text import norm
from controlscope.plans import access, changes, overview, receivables, risks, sql_parts
from controlscope.sources.tables import read_table

TABLE = "reviewer_responses"
DECISIONS = ("confirmed", "remediated", "accepted")
TABLES = {"access": access.TABLE, "receivables": receivables.TABLE, "changes": changes.TABLE, "risks": risks.TABLE}
FINDING = ("area", "row_id", "finding_type")


def counts() -> Column:
    """Whether a response names a finding, a reviewer and a known decision."""
    return (
        norm("area").isin(*TABLES) & F.col("row_id").isNotNull() & (norm("finding_type") != "")
        & (norm("reviewer") != "") & norm("decision").isin(*DECISIONS)
    )


def deciding(responses: DataFrame) -> DataFrame:
    """The deciding response of every answered finding: area and finding_type
    (both normalised), row_id, decision, reviewer, decided_at, responses."""
    latest = F.max(F.struct("decided_at", "response_id", norm("decision").alias("decision"), "reviewer"))
    return (
        responses.where(counts())
        .groupBy(norm("area").alias("area"), "row_id", norm("finding_type").alias("finding_type"))
        .agg(latest.alias("_latest"), F.count("*").alias("responses"))
        .select(*FINDING, "_latest.decision", "_latest.reviewer", "_latest.decided_at", "responses")
    )


def attested(findings: DataFrame, responses: DataFrame) -> DataFrame:
    """Every access finding with its deciding response, if it has one."""
    answers = deciding(responses).where("area = 'access'").drop("area").withColumnRenamed("finding_type", "_label")
    return findings.withColumn("_label", norm("finding_type")).join(answers, ["row_id", "_label"], "left").select(
        "row_id", "finding_type", "risk_rating", "user_id", "system", "decision", "reviewer", "decided_at",
        F.coalesce("responses", F.lit(0)).cast("bigint").alias("responses"),
    )


def _testable() -> Column:
    """Whether a normalised finding_type is a rule of its area that reports
    rows; customer-level findings do not."""
    labels = {
        "access": [*access.ROW_RULES, access.DUPLICATE],
        "receivables": [rule.label for rule in receivables.invoice_rules()],
        "changes": [rule.label for rule in changes.rules()],
        "risks": [rule.label for rule in risks.rules()],
    }
    known = F.lit(False)
    for area, names in labels.items():
        known |= (F.col("area") == area) & F.col("finding_type").isin([name.lower() for name in names])
    return known


def retest(responses: DataFrame, rows: DataFrame, findings: DataFrame) -> DataFrame:
    """Test every finding again whose deciding response says remediated.

    ``rows`` (area, row_id) are the rows of today's tables and ``findings``
    (area, row_id, finding_type, severity) what is found in them. Both are
    reduced to the answered rows before anything else is done with them."""
    remediated = deciding(responses).where("decision = 'remediated'")
    answered = remediated.select("area", "row_id").distinct()
    present = rows.join(answered, ["area", "row_id"], "left_semi").distinct().withColumn("_present", F.lit(True))
    found = (
        findings.where("row_id is not null").select("area", "row_id", norm("finding_type").alias("finding_type"), "severity")
        .join(answered, ["area", "row_id"], "left_semi").groupBy(*FINDING).agg(F.min("severity").alias("_severity"))
    )
    result = (
        F.when(F.col("_present").isNull() | ~_testable(), "Not Testable")
        .when(F.col("_severity").isNotNull(), "Failed").otherwise("Passed")
    )
    return (
        remediated.join(present, ["area", "row_id"], "left").join(found, list(FINDING), "left").withColumn("result", result)
        .select(*FINDING, "reviewer", "decided_at", "result", F.when(F.col("result") == "Failed", F.col("_severity")).alias("severity"))
    )


def table_rows(spark: SparkSession, folder: str) -> DataFrame:
    """area and row_id of every row of the four audited tables."""
    parts = [read_table(spark, folder, name).select(F.lit(area).alias("area"), "row_id") for area, name in TABLES.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def attestation_job(spark: SparkSession, folder: str) -> DataFrame:
    """All access findings with what reviewers decided about them."""
    return attested(access.findings(read_table(spark, folder, access.TABLE)), read_table(spark, folder, TABLE))


def current_findings(spark: SparkSession, folder: str, cfg: overview.AuditConfig = overview.AuditConfig()) -> DataFrame:
    """Today's findings about rows, which a re-test can look up."""
    return overview.findings_union(spark, folder, cfg, customers=False).select(*FINDING, "severity")


# DuckDB statements of what the queries return, used as checks in the tests.

_RESPONSES_SQL = f"""r AS (
  SELECT {sql_parts.norm('area')} AS area, row_id, {sql_parts.norm('finding_type')} AS label,
    {sql_parts.norm('decision')} AS decision, reviewer, decided_at, response_id
  FROM reviewer_responses
  WHERE row_id IS NOT NULL AND {sql_parts.norm('area')} IN ('access', 'receivables', 'changes', 'risks')
    AND {sql_parts.norm('finding_type')} <> '' AND {sql_parts.norm('reviewer')} <> ''
    AND {sql_parts.norm('decision')} IN ('confirmed', 'remediated', 'accepted')),
d AS (
  SELECT *, count(*) OVER (PARTITION BY area, row_id, label) AS responses FROM r
  QUALIFY row_number() OVER (PARTITION BY area, row_id, label ORDER BY decided_at DESC, response_id DESC) = 1)"""


def _union_sql(area: str, label: str, severity: str, statements: list[str]) -> str:
    return " UNION ALL ".join(f"SELECT '{area}' AS area, row_id, {label} AS finding_type, {severity} AS severity FROM ({s})" for s in statements)


_ACCESS_RULES_SQL = [
    access.TERMINATED_SQL, access.DORMANT_SQL, access.MFA_SENSITIVE_SQL, access.MFA_STANDARD_SQL,
    access.EXCESS_PRIVILEGE_SQL, access.CONTRACTOR_SQL, access.DUPLICATES_SQL,
]
_FINDINGS_SQL = " UNION ALL ".join([
    _union_sql("access", "finding_type", "risk_rating", _ACCESS_RULES_SQL),
    _union_sql("receivables", "finding_type", "risk_rating", [
        receivables.MISSING_DUE_DATE_SQL, receivables.CREDIT_BALANCE_SQL, receivables.SEVERELY_AGED_SQL, receivables.SIGNIFICANTLY_OVERDUE_SQL]),
    _union_sql("changes", "exception_type", "risk_rating", [
        changes.MISSING_APPROVAL_SQL, changes.SOD_REQUESTER_SQL, changes.SOD_APPROVER_SQL, changes.BEFORE_APPROVAL_SQL,
        changes.SAME_DAY_SQL, changes.NOT_TESTED_SQL, changes.NO_IMPL_DATE_SQL]),
    _union_sql("risks", "exception_type", "severity", [
        risks.NO_OWNER_SQL, risks.NO_CONTROLS_SQL, risks.OVERDUE_SQL, risks.WEAK_CONTROLS_SQL, risks.STALE_SQL]),
])
ATTESTATION_SQL = f"""WITH {_RESPONSES_SQL},
f AS ({' UNION ALL '.join(f'SELECT row_id, finding_type, risk_rating, user_id, system FROM ({s})' for s in _ACCESS_RULES_SQL)})
SELECT f.*, decision, reviewer, decided_at, coalesce(responses, 0) AS responses
FROM f LEFT JOIN d ON d.area = 'access' AND d.row_id = f.row_id AND d.label = lower(f.finding_type)"""
RETEST_SQL = f"""WITH {_RESPONSES_SQL},
f AS ({_FINDINGS_SQL}),
t AS (
  SELECT 'access' AS area, row_id FROM access_grants UNION ALL SELECT 'receivables', row_id FROM ar_invoices
  UNION ALL SELECT 'changes', row_id FROM change_log UNION ALL SELECT 'risks', row_id FROM risk_register),
labels(area, label) AS (VALUES
  ('access', 'terminated user — active access'), ('access', 'dormant account'),
  ('access', 'mfa not enabled — privileged/sensitive system'), ('access', 'mfa not enabled'),
  ('access', 'excessive privilege — non-it admin access'), ('access', 'contractor — elevated access'),
  ('access', 'duplicate access — same user, same system'),
  ('receivables', 'missing due date'), ('receivables', 'credit balance / negative ar'),
  ('receivables', 'severely aged receivable'), ('receivables', 'significantly overdue receivable'),
  ('changes', 'missing approval'), ('changes', 'sod violation — requester = implementer'),
  ('changes', 'sod violation — approver = implementer'), ('changes', 'implemented before approval'),
  ('changes', 'same-day change — not emergency'), ('changes', 'change not tested'),
  ('changes', 'completed change — no implementation date'),
  ('risks', 'no owner assigned'), ('risks', 'no controls in place'), ('risks', 'overdue mitigation'),
  ('risks', 'high residual risk — weak controls'), ('risks', 'stale open risk — 90+ days overdue'))
SELECT d.area, d.row_id, d.label AS finding_type, reviewer, decided_at,
  CASE WHEN (d.area, d.row_id) NOT IN (SELECT (area, row_id) FROM t) OR (d.area, d.label) NOT IN (SELECT (area, label) FROM labels)
    THEN 'Not Testable' WHEN f.row_id IS NOT NULL THEN 'Failed' ELSE 'Passed' END AS result, f.severity
FROM d LEFT JOIN f ON f.area = d.area AND f.row_id = d.row_id AND lower(f.finding_type) = d.label
WHERE decision = 'remediated'"""
