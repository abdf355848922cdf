"""User-access review: which accounts hold access they should not?

Input is one row per entitlement (user, system, access level) with every
business column as raw text. Six row rules flag terminated users, dormant
accounts, missing MFA, admin access outside IT and elevated contractors; a
seventh finding marks every raw (user_id, system) pair that appears on two or
more rows. Row rules are a single narrow projection; only the duplicate check
and the summaries shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from controlscope.functions.dates import add_timestamps, iso_date_text, midnight, whole_days_truncated
from controlscope.functions.text import norm
from controlscope.operators.dedupe import first_per_key
from controlscope.operators.fanout import Rule, fan_out, text
from controlscope.operators.profile import quality_profile, severity_counts
from controlscope.sources.tables import read_table, require_columns

TABLE = "access_grants"
REQUIRED = (
    "user_id", "name", "email", "department", "role", "system",
    "access_level", "last_login", "status", "mfa_enabled",
)

TERMINATED = "Terminated User — Active Access"
DORMANT = "Dormant Account"
MFA_SENSITIVE = "MFA Not Enabled — Privileged/Sensitive System"
MFA_STANDARD = "MFA Not Enabled"
EXCESS_PRIVILEGE = "Excessive Privilege — Non-IT Admin Access"
CONTRACTOR = "Contractor — Elevated Access"
DUPLICATE = "Duplicate Access — Same User, Same System"
ROW_RULES = (TERMINATED, DORMANT, MFA_SENSITIVE, MFA_STANDARD, EXCESS_PRIVILEGE, CONTRACTOR)

# Days given to an entitlement whose last login is missing or unreadable.
NO_LOGIN_DAYS = 9999

FINDING_COLUMNS = (
    "row_id", "user_id", "name", "email", "department", "role", "system",
    "access_level", "last_login", "days_since_login", "status", "mfa_enabled",
    "finding_type", "risk_rating", "description", "recommendation",
)


@dataclass(frozen=True)
class AccessConfig:
    """Review parameters. Keywords match as substrings of the normalised
    role; high-risk systems match the raw system value exactly."""

    as_of: dt.datetime | Column = dt.datetime(2026, 6, 30)
    dormant_days: int = 90
    privileged_keywords: tuple[str, ...] = (
        "admin", "administrator", "superuser", "root", "privileged", "sysadmin", "dba", "owner",
    )
    high_risk_systems: tuple[str, ...] = (
        "ERP", "Financial System", "Payroll", "HR System", "Active Directory",
    )
    it_departments: tuple[str, ...] = ("it", "information technology", "cybersecurity", "security")
    mfa_off_values: tuple[str, ...] = ("no", "false", "0", "")


def _login_age(df: DataFrame, cfg: AccessConfig) -> DataFrame:
    """Add the parsed login and whole days since then."""
    days = whole_days_truncated(F.col("last_login_ts"), midnight(cfg.as_of))
    return add_timestamps(df, {"last_login_ts": "last_login"}).withColumn(
        "days_since_login", F.greatest(F.lit(0), F.coalesce(days, F.lit(NO_LOGIN_DAYS))).cast("int")
    )


def classify(df: DataFrame, cfg: AccessConfig = AccessConfig()) -> DataFrame:
    """Add the parsed login, the login age and eight non-null flags."""
    role = norm("role")
    keywords = [k.strip().lower() for k in cfg.privileged_keywords if k and k.strip()]
    privileged = F.lit(False)
    for k in keywords:
        privileged = privileged | role.contains(k)
    level = norm("access_level")
    return _login_age(df, cfg).select(
        "*",
        privileged.alias("is_privileged"),
        F.coalesce(F.col("system").isin(*cfg.high_risk_systems), F.lit(False)).alias("is_high_risk_system"),
        norm("department").isin(*cfg.it_departments).alias("is_it"),
        (norm("status") == "terminated").alias("is_terminated"),
        norm("mfa_enabled").isin(*cfg.mfa_off_values).alias("is_mfa_off"),
        level.contains("admin").alias("is_admin_level"),
        (level.contains("read/write") | level.contains("admin")).alias("is_elevated"),
        (norm("department") == "contractor").alias("is_contractor"),
    )


def _who(c: str = "user_id") -> Column:
    return F.coalesce(F.col(c), F.lit("(no user id)"))


def rules(cfg: AccessConfig = AccessConfig()) -> list[Rule]:
    """The six row rules over a classified table, in reporting order."""
    priv, high, term = F.col("is_privileged"), F.col("is_high_risk_system"), F.col("is_terminated")
    days = F.col("days_since_login")
    mfa_off = F.col("is_mfa_off")
    return [
        Rule(
            TERMINATED, term, "Critical",
            text("User ", _who(), " is terminated but still holds ", F.col("access_level"),
                 " access to ", F.col("system"), "."),
            text("Revoke all access for ", _who(), " on ", F.col("system"),
                 " and confirm the leaver process ran."),
        ),
        Rule(
            DORMANT, ~term & (days > cfg.dormant_days),
            F.when(high, "High").otherwise("Medium"),
            text("No login by ", _who(), " on ", F.col("system"), " for ", days.cast("string"),
                 " days (threshold ", str(cfg.dormant_days), ")."),
            text("Confirm the business need of ", _who(), " on ", F.col("system"),
                 " or disable the account."),
        ),
        Rule(
            MFA_SENSITIVE, mfa_off & (priv | high),
            F.when(priv, "Critical").otherwise("High"),
            text("MFA is off for ", _who(), " (role ", F.col("role"), ") on ", F.col("system"), "."),
            text("Enforce MFA for ", _who(), " on ", F.col("system"), " at once."),
        ),
        Rule(
            MFA_STANDARD, mfa_off & ~priv & ~high, "Medium",
            text("MFA is off for ", _who(), " on ", F.col("system"), "."),
            text("Enable MFA for ", _who(), " on ", F.col("system"), "."),
        ),
        Rule(
            EXCESS_PRIVILEGE, F.col("is_admin_level") & ~F.col("is_it") & ~priv, "High",
            text(_who(), " in ", F.col("department"), " holds ", F.col("access_level"),
                 " access to ", F.col("system"), " without an administrative role."),
            text("Reduce the access of ", _who(), " on ", F.col("system"),
                 " to what the role needs."),
        ),
        Rule(
            CONTRACTOR, F.col("is_contractor") & F.col("is_elevated"), "High",
            text("Contractor ", _who(), " holds ", F.col("access_level"), " access to ",
                 F.col("system"), "."),
            text("Confirm a sponsor and an end date for ", _who(), " on ", F.col("system"),
                 ", or lower the access."),
        ),
    ]


def _finding_projection(extra: Sequence[str] = ()) -> list[Column]:
    return [
        *[F.col(c) for c in extra],
        F.col("row_id"), F.col("user_id"), F.col("name"), F.col("email"), F.col("department"),
        F.col("role"), F.col("system"), F.col("access_level"),
        iso_date_text("last_login_ts").alias("last_login"),
        F.col("days_since_login"), F.col("status"), F.col("mfa_enabled"),
    ]


def row_findings(classified: DataFrame, cfg: AccessConfig = AccessConfig(),
                 only: Sequence[str] | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """Findings of the row rules (all, or the labels in ``only``)."""
    chosen = [r for r in rules(cfg) if only is None or r.label in only]
    return fan_out(
        classified, chosen, _finding_projection(keys), detail_col="description",
    )


def duplicate_groups(df: DataFrame, cfg: AccessConfig = AccessConfig(), keys: Sequence[str] = ()) -> DataFrame:
    """One row per raw (user_id, system) pair found on two or more rows,
    carrying the columns of its lowest row_id and the group size. Only the
    logins of these rows are parsed."""
    carry = ["row_id", "name", "email", "department", "role", "last_login", "status", "mfa_enabled"]
    return _login_age(first_per_key(df, [*keys, "user_id", "system"], "row_id", carry, min_count=2), cfg)


def duplicate_findings(df: DataFrame, cfg: AccessConfig = AccessConfig(), keys: Sequence[str] = ()) -> DataFrame:
    """Duplicate-access findings in the findings layout."""
    groups = duplicate_groups(df, cfg, keys)
    return groups.select(
        *[F.col(c) for c in keys],
        "row_id", "user_id", "name", "email", "department", "role", "system",
        F.lit("Multiple").alias("access_level"),
        iso_date_text("last_login_ts").alias("last_login"),
        "days_since_login", "status", "mfa_enabled",
        F.lit(DUPLICATE).alias("finding_type"),
        F.lit("High").alias("risk_rating"),
        *duplicate_messages(),
    )


def duplicate_messages() -> list[Column]:
    """Description and recommendation of a duplicate-access finding."""
    return [
        text("User ", _who(), " holds more than one entitlement row for ", F.col("system"),
             ".").alias("description"),
        text("Consolidate the entitlements of ", _who(), " on ", F.col("system"),
             " into one approved grant.").alias("recommendation"),
    ]


def findings(df: DataFrame, cfg: AccessConfig = AccessConfig(), keys: Sequence[str] = ()) -> DataFrame:
    """All access findings: row findings followed by duplicate findings.

    ``keys`` names population columns (for example an export file id); the
    duplicate check then runs within each population."""
    return row_findings(classify(df, cfg), cfg, keys=keys).unionByName(duplicate_findings(df, cfg, keys))


def rule_table(df: DataFrame, label: str, cfg: AccessConfig = AccessConfig()) -> DataFrame:
    """Findings of one row rule: row_id, user_id, system, days, type, rating."""
    return row_findings(classify(df, cfg), cfg, only=[label]).select(
        "row_id", "user_id", "system", "days_since_login", "finding_type", "risk_rating"
    )


def summary(findings_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Finding type by severity, zero-filled, with a row total."""
    sev = F.col("risk_rating")
    counts = [
        F.count_if(sev == s).alias(s.lower()) for s in ("Critical", "High", "Medium", "Low")
    ]
    return (
        findings_df.groupBy(*keys, "finding_type")
        .agg(*counts)
        .select(*keys, "finding_type", "critical", "high", "medium", "low",
                (F.col("critical") + F.col("high") + F.col("medium") + F.col("low")).alias("total"))
    )


def kpis(df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Reach: input records, findings, distinct affected users and systems."""
    inputs = df.agg(F.count("*").alias("input_records"))
    reach = findings_df.agg(
        F.count("*").alias("total_findings"),
        F.count_distinct("user_id").alias("affected_users"),
        F.count_distinct("system").alias("flagged_systems"),
    )
    return inputs.crossJoin(reach)


def listing(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Population listing with an ISO login date and no derived columns."""
    return add_timestamps(df, {"_login_ts": "last_login"}).select(
        *keys, "row_id", "user_id", "name", "email", "department", "role", "system", "access_level",
        iso_date_text("_login_ts").alias("last_login"),
        "status", "mfa_enabled",
    )


def role_matrix(df: DataFrame) -> DataFrame:
    """Which access each role holds on each system, by distinct users, and the
    share of the role's users who hold it. Repeated rows collapse before the
    shuffle."""
    held = df.select(norm("user_id").alias("_user"), *[norm(c).alias(c) for c in ("role", "system", "access_level")]).where("_user <> ''")
    cells = held.distinct().groupBy("role", "system", "access_level").agg(F.count("*").alias("users"))
    roles = held.select("role", "_user").distinct().groupBy("role").agg(F.count("*").alias("role_users"))
    return cells.join(roles, "role").select(
        "role", "system", "access_level", "users", "role_users", (F.col("users") / F.col("role_users")).alias("share"))


def quality(df: DataFrame) -> DataFrame:
    """Null counts of the key columns; no row is dropped."""
    return quality_profile(
        df, [(c, "null", F.col(c).isNull()) for c in ("user_id", "name", "status", "system")]
    )


def review(df: DataFrame, cfg: AccessConfig = AccessConfig()) -> dict[str, DataFrame]:
    """The whole review as a report bundle of lazy tables."""
    require_columns(df, REQUIRED, "access export")
    found = findings(df, cfg)
    return {
        "quality": quality(df),
        "findings": found,
        "summary": summary(found),
        "listing": listing(df),
        "kpis": kpis(df, found),
        "severity": severity_counts(found),
    }


# Table-level entry points: (spark, folder holding the export tables).

def _load(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def login_age_job(spark: SparkSession, folder: str) -> DataFrame:
    return classify(_load(spark, folder)).select("row_id", "last_login_ts", "days_since_login")


def classify_job(spark: SparkSession, folder: str) -> DataFrame:
    return classify(_load(spark, folder)).select(
        "row_id", "is_privileged", "is_high_risk_system", "is_it", "is_terminated",
        "is_mfa_off", "is_admin_level", "is_elevated", "is_contractor",
    )


def terminated_job(spark: SparkSession, folder: str) -> DataFrame:
    return rule_table(_load(spark, folder), TERMINATED)


def dormant_job(spark: SparkSession, folder: str) -> DataFrame:
    return rule_table(_load(spark, folder), DORMANT)


def mfa_sensitive_job(spark: SparkSession, folder: str) -> DataFrame:
    return rule_table(_load(spark, folder), MFA_SENSITIVE)


def mfa_standard_job(spark: SparkSession, folder: str) -> DataFrame:
    return rule_table(_load(spark, folder), MFA_STANDARD)


def excess_privilege_job(spark: SparkSession, folder: str) -> DataFrame:
    return rule_table(_load(spark, folder), EXCESS_PRIVILEGE)


def contractor_job(spark: SparkSession, folder: str) -> DataFrame:
    return rule_table(_load(spark, folder), CONTRACTOR)


def duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    groups = duplicate_groups(_load(spark, folder))
    return groups.select(
        "row_id", "user_id", "system", "name", "days_since_login",
        F.lit("Multiple").alias("access_level"), "record_count",
        F.lit(DUPLICATE).alias("finding_type"), F.lit("High").alias("risk_rating"),
    )


def findings_job(spark: SparkSession, folder: str) -> DataFrame:
    return findings(_load(spark, folder))


def summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return summary(findings(_load(spark, folder)))


def kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    df = _load(spark, folder)
    return kpis(df, findings(df))


def listing_job(spark: SparkSession, folder: str) -> DataFrame:
    return listing(_load(spark, folder))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality(_load(spark, folder))


def role_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return role_matrix(_load(spark, folder))


def clean_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every text column of the access export normalised (never null)."""
    return _load(spark, folder).select("row_id", *[norm(c).alias(c) for c in REQUIRED])


# DuckDB statements of what the queries return, written independently of the
# Spark code above and used as checks in the tests.

def _sql_classified() -> str:
    from controlscope.plans import sql_parts as q
    cfg = AccessConfig()
    role, level, dept = q.norm("role"), q.norm("access_level"), q.norm("department")
    priv = " OR ".join(f"contains({role}, '{k}')" for k in cfg.privileged_keywords)
    systems = ", ".join(f"'{s}'" for s in cfg.high_risk_systems)
    it = ", ".join(f"'{s}'" for s in cfg.it_departments)
    return f"""
WITH a AS (SELECT *, {q.ts('last_login')} AS login_ts FROM access_grants),
c AS (
  SELECT *,
    CAST(greatest(0, coalesce(CAST(trunc((epoch({q.AS_OF_TS}) - epoch(login_ts)) / 86400) AS BIGINT), 9999)) AS INTEGER) AS days,
    ({priv}) AS priv,
    coalesce(system IN ({systems}), false) AS high,
    {dept} IN ({it}) AS is_it,
    {q.norm('status')} = 'terminated' AS term,
    {q.norm('mfa_enabled')} IN ('no', 'false', '0', '') AS mfa_off,
    contains({level}, 'admin') AS admin_level,
    (contains({level}, 'read/write') OR contains({level}, 'admin')) AS elevated,
    {dept} = 'contractor' AS contractor
  FROM a),
rf AS (
  SELECT row_id, user_id, system, days, '{TERMINATED}' AS finding_type, 'Critical' AS risk_rating FROM c WHERE term
  UNION ALL SELECT row_id, user_id, system, days, '{DORMANT}', CASE WHEN high THEN 'High' ELSE 'Medium' END
    FROM c WHERE NOT term AND days > 90
  UNION ALL SELECT row_id, user_id, system, days, '{MFA_SENSITIVE}', CASE WHEN priv THEN 'Critical' ELSE 'High' END
    FROM c WHERE mfa_off AND (priv OR high)
  UNION ALL SELECT row_id, user_id, system, days, '{MFA_STANDARD}', 'Medium' FROM c WHERE mfa_off AND NOT priv AND NOT high
  UNION ALL SELECT row_id, user_id, system, days, '{EXCESS_PRIVILEGE}', 'High' FROM c WHERE admin_level AND NOT is_it AND NOT priv
  UNION ALL SELECT row_id, user_id, system, days, '{CONTRACTOR}', 'High' FROM c WHERE contractor AND elevated),
g AS (SELECT user_id, system, count(*) AS n, min(row_id) AS first_id FROM c GROUP BY user_id, system HAVING count(*) >= 2),
dup AS (SELECT c.row_id, c.user_id, c.system, c.name, c.days, g.n FROM g JOIN c ON c.row_id = g.first_id),
f AS (SELECT row_id, user_id, system, finding_type, risk_rating FROM rf
      UNION ALL SELECT row_id, user_id, system, '{DUPLICATE}', 'High' FROM dup)
"""


def _sql_rule(label: str) -> str:
    return _sql_classified() + f"""SELECT row_id, user_id, system, days AS days_since_login, finding_type, risk_rating
FROM rf WHERE finding_type = '{label}'"""


LOGIN_AGE_SQL = _sql_classified() + "SELECT row_id, login_ts AS last_login_ts, days AS days_since_login FROM c"
CLASSIFY_SQL = _sql_classified() + """SELECT row_id, priv AS is_privileged, high AS is_high_risk_system,
  is_it, term AS is_terminated, mfa_off AS is_mfa_off, admin_level AS is_admin_level,
  elevated AS is_elevated, contractor AS is_contractor FROM c"""
TERMINATED_SQL = _sql_rule(TERMINATED)
DORMANT_SQL = _sql_rule(DORMANT)
MFA_SENSITIVE_SQL = _sql_rule(MFA_SENSITIVE)
MFA_STANDARD_SQL = _sql_rule(MFA_STANDARD)
EXCESS_PRIVILEGE_SQL = _sql_rule(EXCESS_PRIVILEGE)
CONTRACTOR_SQL = _sql_rule(CONTRACTOR)
DUPLICATES_SQL = _sql_classified() + f"""SELECT row_id, user_id, system, name, days AS days_since_login,
  'Multiple' AS access_level, n AS record_count, '{DUPLICATE}' AS finding_type, 'High' AS risk_rating FROM dup"""
SUMMARY_SQL = _sql_classified() + """SELECT finding_type,
  count(*) FILTER (WHERE risk_rating = 'Critical') AS critical,
  count(*) FILTER (WHERE risk_rating = 'High') AS high,
  count(*) FILTER (WHERE risk_rating = 'Medium') AS medium,
  count(*) FILTER (WHERE risk_rating = 'Low') AS low,
  count(*) FILTER (WHERE risk_rating IN ('Critical', 'High', 'Medium', 'Low')) AS total
FROM f GROUP BY finding_type"""
KPIS_SQL = _sql_classified() + """SELECT (SELECT count(*) FROM access_grants) AS input_records,
  count(*) AS total_findings, count(DISTINCT user_id) AS affected_users,
  count(DISTINCT system) AS flagged_systems FROM f"""


def _sql_listing() -> str:
    from controlscope.plans import sql_parts as q
    return f"""SELECT row_id, user_id, name, email, department, role, system, access_level,
  {q.iso(q.ts('last_login'))} AS last_login, status, mfa_enabled FROM access_grants"""


def _sql_clean_text() -> str:
    from controlscope.plans import sql_parts as q
    return "SELECT row_id, " + ", ".join(f"{q.norm(c)} AS {c}" for c in REQUIRED) + " FROM access_grants"


LISTING_SQL = _sql_listing()
CLEAN_TEXT_SQL = _sql_clean_text()
QUALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, 'null' AS issue, count(*) FILTER (WHERE {c} IS NULL) AS n FROM access_grants"
    for c in ("user_id", "name", "status", "system")
)


def _sql_role_matrix() -> str:
    from controlscope.plans import sql_parts as q
    return f"""WITH h AS (
  SELECT {q.norm('user_id')} AS u, {q.norm('role')} AS role, {q.norm('system')} AS system,
    {q.norm('access_level')} AS access_level FROM access_grants),
r AS (SELECT role, count(DISTINCT u) AS role_users FROM h WHERE u <> '' GROUP BY role)
SELECT role, system, access_level, count(DISTINCT u) AS users, role_users, count(DISTINCT u) / role_users AS share
FROM h JOIN r USING (role) WHERE u <> '' GROUP BY role, system, access_level, role_users"""


ROLE_MATRIX_SQL = _sql_role_matrix()
