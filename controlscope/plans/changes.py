"""Change-management audit: which changes broke the process, and which do we
sample for testing?

Seven row rules scan the whole change log (no shuffle). The audit sample is
every emergency change plus a seeded fill of normal changes up to a target
size, drawn by ordering on an md5 hash so it is reproducible under any
partitioning. The sample is then annotated from the exception table
(matched on change_id) to form the workpaper.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from controlscope.functions.dates import add_timestamps, iso_date_text, midnight
from controlscope.functions.text import norm, strip_ws
from controlscope.operators.fanout import Rule, fan_out, text
from controlscope.operators.profile import quality_profile, severity_counts
from controlscope.operators.ranking import global_rank
from controlscope.operators.sampling import hash_sample, sample_target
from controlscope.sources.tables import read_table, require_columns

TABLE = "change_log"
REQUIRED = (
    "change_id", "description", "category", "requested_by", "approved_by", "implemented_by",
    "request_date", "approval_date", "implementation_date", "status", "is_emergency", "tested",
)

# Ticket ids whose number counts: CHG- in any case, then 1 to 18 digits.
TICKET = r"^(?i:CHG)-([0-9]{1,18})$"

MISSING_APPROVAL = "Missing Approval"
SOD_REQUESTER = "SOD Violation — Requester = Implementer"
SOD_APPROVER = "SOD Violation — Approver = Implementer"
BEFORE_APPROVAL = "Implemented Before Approval"
SAME_DAY = "Same-Day Change — Not Emergency"
NOT_TESTED = "Change Not Tested"
NO_IMPL_DATE = "Completed Change — No Implementation Date"

TARGETED = "Targeted — Emergency Change"
APPROVAL_MISSING_MARK = "No ⚠️"
EXCEPTION_NOTE = "⚠️ See Exceptions Sheet"
AUDIT_PERIOD = "Full CSV range"
METHOD = (
    "Illustrative risk-based sampling | Population: %d | Sample Size: %d | "
    "Emergency (targeted): %d | Random: %d | Random seed: %d"
)
REVIEWER_COLUMNS = (
    "testing_evidence", "sod_verified", "impl_date_matches",
    "workpaper_conclusion", "auditor_initials", "review_date",
)


@dataclass(frozen=True)
class ChangeConfig:
    as_of: dt.date | Column = dt.date(2026, 6, 30)
    sample_size: int | None = None
    seed: int = 42
    not_tested_values: tuple[str, ...] = ("no", "false", "0", "")


def random_label(seed: int) -> str:
    return f"Random Sample (seed={seed})"


def prepare(df: DataFrame) -> DataFrame:
    """Add parsed timestamps, normalised people and the emergency flag."""
    parsed = add_timestamps(df, {
        "request_ts": "request_date",
        "approval_ts": "approval_date",
        "implementation_ts": "implementation_date",
    })
    return parsed.select(
        "*",
        norm("requested_by").alias("_req"),
        norm("approved_by").alias("_app"),
        norm("implemented_by").alias("_imp"),
        (norm("is_emergency") == "yes").alias("is_emergency_flag"),
    )


def _id() -> Column:
    return F.coalesce(F.col("change_id"), F.lit("(no id)"))


def rules(cfg: ChangeConfig = ChangeConfig()) -> list[Rule]:
    req, app, imp = F.col("_req"), F.col("_app"), F.col("_imp")
    rts, ats, its = F.col("request_ts"), F.col("approval_ts"), F.col("implementation_ts")
    emergency = F.col("is_emergency_flag")
    return [
        Rule(MISSING_APPROVAL, app == "", "Critical",
             text("Change ", _id(), " has no approver recorded."),
             text("Obtain evidence of approval for ", _id(), " or treat it as unauthorised.")),
        Rule(SOD_REQUESTER, (req == imp) & (req != ""), "High",
             text("Change ", _id(), " was requested and implemented by ", F.col("implemented_by"), "."),
             text("Confirm an independent review of ", _id(), ".")),
        Rule(SOD_APPROVER, (app == imp) & (app != ""), "High",
             text("Change ", _id(), " was approved and implemented by ", F.col("implemented_by"), "."),
             text("Require a second approver for changes such as ", _id(), ".")),
        Rule(BEFORE_APPROVAL, ats.isNotNull() & its.isNotNull() & (its < ats), "Critical",
             text("Change ", _id(), " was implemented on ", F.date_format(its, "yyyy-MM-dd"),
                  " before its approval on ", F.date_format(ats, "yyyy-MM-dd"), "."),
             text("Investigate why ", _id(), " went live before approval.")),
        Rule(SAME_DAY,
             rts.isNotNull() & (rts == ats) & (ats == its) & ~emergency, "Medium",
             text("Change ", _id(), " was requested, approved and implemented on ",
                  F.date_format(rts, "yyyy-MM-dd"), " without being an emergency."),
             text("Check that ", _id(), " had adequate review time.")),
        Rule(NOT_TESTED, norm("tested").isin(*cfg.not_tested_values), "High",
             text("Change ", _id(), " has no testing evidence (tested = '",
                  F.coalesce(F.col("tested"), F.lit("")), "')."),
             text("Obtain test evidence for ", _id(), " or assess the impact of untested change.")),
        Rule(NO_IMPL_DATE, (norm("status") == "completed") & its.isNull(), "Medium",
             text("Change ", _id(), " is completed but has no usable implementation date ('",
                  F.coalesce(F.col("implementation_date"), F.lit("")), "')."),
             text("Record the implementation date of ", _id(), ".")),
    ]


EXCEPTION_COLUMNS = (
    "row_id", "change_id", "description", "category", "exception_type", "risk_rating",
    "detail", "recommendation",
)


def exceptions(prepared_df: DataFrame, cfg: ChangeConfig = ChangeConfig(),
               only: Sequence[str] | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """Exceptions over the whole population, one row per (row, rule)."""
    chosen = [r for r in rules(cfg) if only is None or r.label in only]
    return fan_out(
        prepared_df, chosen, [*keys, "row_id", "change_id", "description", "category"],
        type_col="exception_type", detail_col="detail",
    )


@dataclass(frozen=True)
class SamplePlan:
    """Scalar facts fixing the draw: counts and sizes."""

    population: int
    emergencies: int
    target: int
    random_count: int
    seed: int

    @property
    def normals(self) -> int:
        return self.population - self.emergencies

    @property
    def method(self) -> str:
        return METHOD % (self.population, self.target, self.emergencies, self.random_count, self.seed)


def plan_sample(prepared_df: DataFrame, cfg: ChangeConfig = ChangeConfig()) -> SamplePlan:
    """Size the sample from two counts (one small aggregate action).

    Raises on an empty population or a target of zero or less."""
    row = prepared_df.agg(
        F.count("*").alias("n"), F.count_if(F.col("is_emergency_flag")).alias("e")
    ).first()
    population, emergencies = int(row["n"]), int(row["e"])
    if population == 0:
        raise ValueError("the change population is empty")
    target = sample_target(population, cfg.sample_size)
    if target <= 0:
        raise ValueError(f"sample size must be positive, got {target}")
    k = min(max(0, target - emergencies), population - emergencies)
    return SamplePlan(population, emergencies, target, k, cfg.seed)


def sample(prepared_df: DataFrame, plan: SamplePlan) -> DataFrame:
    """Every emergency row plus the seeded fill, numbered 1..n by change_id
    (nulls first) then row_id."""
    targeted = prepared_df.where(F.col("is_emergency_flag")).withColumn(
        "selection_method", F.lit(TARGETED)
    )
    fill = hash_sample(
        prepared_df.where(~F.col("is_emergency_flag")), plan.random_count, plan.seed,
        F.col("change_id"), F.col("row_id"),
    ).withColumn("selection_method", F.lit(random_label(plan.seed)))
    both = targeted.unionByName(fill)
    return global_rank(
        both, [F.col("change_id").asc_nulls_first(), F.col("row_id").asc()], "sample_number"
    )


SAMPLE_COLUMNS = (
    "sample_number", "row_id", "change_id", "description", "category", "is_emergency",
    "selection_method",
)


def workpaper(sample_df: DataFrame, exceptions_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Annotate the sample from the exceptions, matched on change_id; rows
    without one share their marks.

    Only exceptions of sampled ids are aggregated (a semi-join first), so the
    per-id flags are bounded by the sample, not the population."""
    same_id = F.col("change_id").eqNullSafe(F.col("_id"))
    for key in keys:
        same_id &= F.col(key) == F.col(f"_{key}")
    of_population = [F.col(key).alias(f"_{key}") for key in keys]
    ids = sample_df.select(*of_population, F.col("change_id").alias("_id")).distinct()
    flags = (
        exceptions_df.join(ids, same_id, "left_semi")
        .groupBy(*of_population, F.col("change_id").alias("_id"))
        .agg(F.bool_or(F.col("exception_type") == MISSING_APPROVAL).alias("_missing_approval"))
    )
    joined = sample_df.join(flags, same_id, "left")
    approval = (
        F.when(F.coalesce(F.col("_missing_approval"), F.lit(False)), APPROVAL_MISSING_MARK)
        .when(norm("approved_by") != "", "Yes")
        .otherwise("")
    )
    notes = F.when(F.col("_missing_approval").isNotNull(), EXCEPTION_NOTE).otherwise("")
    blank = F.lit("")
    return joined.select(
        *keys, "sample_number", "row_id", "change_id", "description", "category", "is_emergency",
        "selection_method",
        approval.alias("approval_documented"),
        blank.alias("testing_evidence"), blank.alias("sod_verified"), blank.alias("impl_date_matches"),
        notes.alias("auditor_notes"),
        blank.alias("workpaper_conclusion"), blank.alias("auditor_initials"), blank.alias("review_date"),
    )


def listing(prepared_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The full log with ISO dates ('' when a date does not parse)."""
    return prepared_df.select(
        *keys, "row_id", "change_id", "description", "category", "requested_by", "approved_by",
        "implemented_by",
        iso_date_text("request_ts").alias("request_date"),
        iso_date_text("approval_ts").alias("approval_date"),
        iso_date_text("implementation_ts").alias("implementation_date"),
        "status", "is_emergency", "tested",
    )


def evidence(sample_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Who did what and when, for each sampled change."""
    return sample_df.select(
        *keys, "sample_number", "row_id", "change_id", "requested_by", "approved_by", "implemented_by",
        iso_date_text("request_ts").alias("request_date"),
        iso_date_text("approval_ts").alias("approval_date"),
        iso_date_text("implementation_ts").alias("implementation_date"),
        "status", "tested",
    )


def sampling_record(spark: SparkSession, plan: SamplePlan) -> DataFrame:
    return spark.createDataFrame(
        [(plan.population, plan.target, plan.emergencies, plan.random_count, plan.seed, plan.method)],
        "population bigint, target_size bigint, targeted bigint, random_count bigint, seed int, method string",
    )


def summary(exceptions_df: DataFrame, plan: SamplePlan, cfg: ChangeConfig = ChangeConfig()) -> DataFrame:
    """One row describing the population, the sample and the exceptions. The
    plan fixes the size of the sample, which need not be drawn for it."""
    return exceptions_df.agg(F.count("*").alias("exceptions")).select(
        F.lit(AUDIT_PERIOD).alias("audit_period"),
        F.lit(plan.population).cast("bigint").alias("population"),
        F.lit(plan.emergencies).cast("bigint").alias("emergency_changes"),
        F.lit(plan.normals).cast("bigint").alias("normal_changes"),
        F.lit(plan.emergencies + plan.random_count).cast("bigint").alias("sample_size_selected"),
        F.lit(plan.emergencies).cast("bigint").alias("targeted"),
        F.lit(plan.random_count).cast("bigint").alias("random_count"),
        "exceptions",
        F.lit(plan.method).alias("sampling_method"),
        midnight(cfg.as_of).cast("date").alias("run_date"),
    )


def quality(prepared_df: DataFrame) -> DataFrame:
    """Nulls in ids, people and status; missing or unreadable dates."""
    checks = [(c, "null", F.col(c).isNull())
              for c in ("change_id", "requested_by", "approved_by", "implemented_by", "status")]
    checks += [
        ("request_date", "missing_or_bad", F.col("request_ts").isNull()),
        ("approval_date", "missing_or_bad", F.col("approval_ts").isNull()),
        ("implementation_date", "missing_or_bad", F.col("implementation_ts").isNull()),
    ]
    return quality_profile(prepared_df, checks)


def duty_matrix(df: DataFrame) -> DataFrame:
    """How many changes each person requested, approved and implemented, and in
    how many they combined these duties. A row gives one record for each
    person it names, counted before the shuffle."""
    people = df.select(norm("requested_by").alias("_req"), norm("approved_by").alias("_app"), norm("implemented_by").alias("_imp"))
    named = people.select("*", F.explode(F.array_distinct(F.array("_req", "_app", "_imp"))).alias("person")).where("person <> ''")
    requested, approved, implemented = (F.col(c) == F.col("person") for c in ("_req", "_app", "_imp"))
    return named.groupBy("person").agg(
        F.count_if(requested).alias("requested"),
        F.count_if(approved).alias("approved"),
        F.count_if(implemented).alias("implemented"),
        F.count_if(requested & approved).alias("requested_approved"),
        F.count_if(requested & implemented).alias("requested_implemented"),
        F.count_if(approved & implemented).alias("approved_implemented"),
        F.count_if(requested & approved & implemented).alias("all_three"),
    )


def number_gaps(df: DataFrame) -> DataFrame:
    """Ranges of ticket numbers that the log lacks, and when their neighbours
    were first logged. Ids that are not ``CHG-`` and up to 18 digits have no
    number. Distinct numbers are ranked, and each is joined with its
    successor, so no task holds the whole sequence."""
    ticket = strip_ws("change_id")
    present = (
        df.where(ticket.rlike(TICKET)).groupBy(F.regexp_extract(ticket, TICKET, 1).cast("bigint").alias("number"))
        .agg(F.min("logged_at").alias("logged"))
    )
    ranked = global_rank(present, [F.col("number").asc()], "_place", "bigint")
    after = ranked.select((F.col("_place") - 1).alias("_place"), F.col("number").alias("_next"), F.col("logged").alias("logged_after"))
    return ranked.join(after, "_place").where(F.col("_next") > F.col("number") + 1).select(
        (F.col("number") + 1).alias("first_missing"), (F.col("_next") - 1).alias("last_missing"),
        (F.col("_next") - F.col("number") - 1).alias("missing"),
        F.col("logged").alias("logged_before"), "logged_after",
    )


def change_audit(df: DataFrame, cfg: ChangeConfig = ChangeConfig()) -> dict[str, DataFrame]:
    """The whole change audit as a bundle of tables."""
    require_columns(df, REQUIRED, "change log")
    prep = prepare(df)
    plan = plan_sample(prep, cfg)
    drawn = sample(prep, plan)
    exc = exceptions(prep, cfg)
    spark = df.sparkSession
    return {
        "quality": quality(prep),
        "full_log": listing(prep),
        "exceptions": exc,
        "workpaper": workpaper(drawn, exc),
        "evidence": evidence(drawn),
        "sampling": sampling_record(spark, plan),
        "summary": summary(exc, plan, cfg),
        "severity": severity_counts(exc),
    }


# Table-level entry points: (spark, folder holding the export tables).

def _prepared(spark: SparkSession, folder: str) -> DataFrame:
    return prepare(read_table(spark, folder, TABLE))


def coerce_timestamps_job(spark: SparkSession, folder: str) -> DataFrame:
    return _prepared(spark, folder).select("row_id", "request_ts", "approval_ts", "implementation_ts")


def sample_size_job(spark: SparkSession, folder: str) -> DataFrame:
    prep = _prepared(spark, folder)
    plan = plan_sample(prep)
    return spark.createDataFrame([(plan.population, plan.target)], "population bigint, target bigint")


def emergency_job(spark: SparkSession, folder: str) -> DataFrame:
    return _prepared(spark, folder).where(F.col("is_emergency_flag")).select(
        "row_id", "change_id", "is_emergency", F.lit(TARGETED).alias("selection_method")
    )


def random_fill_job(spark: SparkSession, folder: str) -> DataFrame:
    prep = _prepared(spark, folder)
    plan = plan_sample(prep)
    return hash_sample(
        prep.where(~F.col("is_emergency_flag")), plan.random_count, plan.seed,
        F.col("change_id"), F.col("row_id"),
    ).select("row_id", "change_id", F.lit(random_label(plan.seed)).alias("selection_method"))


def sample_job(spark: SparkSession, folder: str) -> DataFrame:
    prep = _prepared(spark, folder)
    return sample(prep, plan_sample(prep)).select(*SAMPLE_COLUMNS)


def sampling_method_job(spark: SparkSession, folder: str) -> DataFrame:
    return sampling_record(spark, plan_sample(_prepared(spark, folder)))


def _rule_job(spark: SparkSession, folder: str, label: str) -> DataFrame:
    return exceptions(_prepared(spark, folder), only=[label]).select(
        "row_id", "change_id", "exception_type", "risk_rating"
    )


def missing_approval_job(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_job(spark, folder, MISSING_APPROVAL)


def sod_requester_job(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_job(spark, folder, SOD_REQUESTER)


def sod_approver_job(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_job(spark, folder, SOD_APPROVER)


def before_approval_job(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_job(spark, folder, BEFORE_APPROVAL)


def same_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_job(spark, folder, SAME_DAY)


def not_tested_job(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_job(spark, folder, NOT_TESTED)


def no_impl_date_job(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_job(spark, folder, NO_IMPL_DATE)


def exceptions_job(spark: SparkSession, folder: str) -> DataFrame:
    return exceptions(_prepared(spark, folder))


def workpaper_job(spark: SparkSession, folder: str) -> DataFrame:
    prep = _prepared(spark, folder)
    return workpaper(sample(prep, plan_sample(prep)), exceptions(prep))


def listing_job(spark: SparkSession, folder: str) -> DataFrame:
    return listing(prepare(read_table(spark, folder, TABLE)))


def evidence_job(spark: SparkSession, folder: str) -> DataFrame:
    prep = _prepared(spark, folder)
    return evidence(sample(prep, plan_sample(prep)))


def summary_job(spark: SparkSession, folder: str) -> DataFrame:
    prep = _prepared(spark, folder)
    plan = plan_sample(prep)
    return summary(exceptions(prep), plan)


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality(_prepared(spark, folder))


def duty_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return duty_matrix(read_table(spark, folder, TABLE))


def log_completeness_job(spark: SparkSession, folder: str) -> DataFrame:
    return number_gaps(read_table(spark, folder, TABLE))


# DuckDB statements of what the queries return, written independently of the
# Spark code above and used as checks in the tests (default parameters).

def _sql_base() -> str:
    from controlscope.plans import sql_parts as q
    return f"""
WITH p AS (
  SELECT *, {q.ts('request_date')} AS rts, {q.ts('approval_date')} AS ats,
    {q.ts('implementation_date')} AS its,
    {q.norm('requested_by')} AS req, {q.norm('approved_by')} AS app, {q.norm('implemented_by')} AS imp,
    {q.norm('is_emergency')} = 'yes' AS emergency
  FROM change_log),
x AS (
  SELECT row_id, change_id, '{MISSING_APPROVAL}' AS exception_type, 'Critical' AS risk_rating FROM p WHERE app = ''
  UNION ALL SELECT row_id, change_id, '{SOD_REQUESTER}', 'High' FROM p WHERE req = imp AND req <> ''
  UNION ALL SELECT row_id, change_id, '{SOD_APPROVER}', 'High' FROM p WHERE app = imp AND app <> ''
  UNION ALL SELECT row_id, change_id, '{BEFORE_APPROVAL}', 'Critical' FROM p WHERE its < ats
  UNION ALL SELECT row_id, change_id, '{SAME_DAY}', 'Medium' FROM p WHERE rts = ats AND ats = its AND NOT emergency
  UNION ALL SELECT row_id, change_id, '{NOT_TESTED}', 'High' FROM p WHERE {q.norm('tested')} IN ('no', 'false', '0', '')
  UNION ALL SELECT row_id, change_id, '{NO_IMPL_DATE}', 'Medium' FROM p WHERE {q.norm('status')} = 'completed' AND its IS NULL),
sz AS (
  SELECT count(*) AS pop, count(*) FILTER (WHERE emergency) AS e,
    CASE WHEN count(*) <= 24 THEN count(*) WHEN count(*) <= 99 THEN 25 ELSE 40 END AS target
  FROM p),
kk AS (SELECT pop, e, target, least(greatest(0, target - e), pop - e) AS k FROM sz),
d AS (
  SELECT p.*, row_number() OVER (ORDER BY md5('42:' || coalesce(change_id, '')), row_id) AS draw
  FROM p WHERE NOT emergency),
s0 AS (
  SELECT p.*, '{TARGETED}' AS selection_method FROM p WHERE emergency
  UNION ALL SELECT d.* EXCLUDE (draw), 'Random Sample (seed=42)' FROM d, kk WHERE d.draw <= kk.k),
s AS (SELECT row_number() OVER (ORDER BY change_id NULLS FIRST, row_id) AS sample_number, * FROM s0),
flags AS (
  SELECT change_id, bool_or(exception_type = '{MISSING_APPROVAL}') AS missing FROM x GROUP BY change_id)
"""


def _sql_rule(label: str) -> str:
    return _sql_base() + f"SELECT * FROM x WHERE exception_type = '{label}'"


def _sql_dates() -> str:
    from controlscope.plans import sql_parts as q
    return q.iso("rts") + " AS request_date, " + q.iso("ats") + " AS approval_date, " + q.iso("its") + " AS implementation_date"


COERCE_TIMESTAMPS_SQL = _sql_base() + "SELECT row_id, rts AS request_ts, ats AS approval_ts, its AS implementation_ts FROM p"
SAMPLE_SIZE_SQL = _sql_base() + "SELECT pop AS population, target FROM sz"
EMERGENCY_SQL = _sql_base() + f"SELECT row_id, change_id, is_emergency, '{TARGETED}' AS selection_method FROM p WHERE emergency"
RANDOM_FILL_SQL = _sql_base() + """SELECT row_id, change_id, selection_method FROM s0
WHERE selection_method = 'Random Sample (seed=42)'"""
SAMPLE_SQL = _sql_base() + """SELECT sample_number, row_id, change_id, description, category, is_emergency,
  selection_method FROM s"""
SAMPLING_METHOD_SQL = _sql_base() + """SELECT pop AS population, target AS target_size, e AS targeted,
  k AS random_count, 42 AS seed,
  'Illustrative risk-based sampling | Population: ' || pop || ' | Sample Size: ' || target
  || ' | Emergency (targeted): ' || e || ' | Random: ' || k || ' | Random seed: 42' AS method FROM kk"""
MISSING_APPROVAL_SQL = _sql_rule(MISSING_APPROVAL)
SOD_REQUESTER_SQL = _sql_rule(SOD_REQUESTER)
SOD_APPROVER_SQL = _sql_rule(SOD_APPROVER)
BEFORE_APPROVAL_SQL = _sql_rule(BEFORE_APPROVAL)
SAME_DAY_SQL = _sql_rule(SAME_DAY)
NOT_TESTED_SQL = _sql_rule(NOT_TESTED)
NO_IMPL_DATE_SQL = _sql_rule(NO_IMPL_DATE)
WORKPAPER_SQL = _sql_base() + f"""SELECT s.sample_number, s.row_id, s.change_id, s.description, s.category,
  s.is_emergency, s.selection_method,
  CASE WHEN coalesce(f.missing, false) THEN '{APPROVAL_MISSING_MARK}'
       WHEN s.app <> '' THEN 'Yes' ELSE '' END AS approval_documented,
  '' AS testing_evidence, '' AS sod_verified, '' AS impl_date_matches,
  CASE WHEN f.missing IS NOT NULL THEN '{EXCEPTION_NOTE}' ELSE '' END AS auditor_notes,
  '' AS workpaper_conclusion, '' AS auditor_initials, '' AS review_date
FROM s LEFT JOIN flags f ON f.change_id IS NOT DISTINCT FROM s.change_id"""
LISTING_SQL = _sql_base() + f"""SELECT row_id, change_id, description, category, requested_by, approved_by,
  implemented_by, {_sql_dates()}, status, is_emergency, tested FROM p"""
EVIDENCE_SQL = _sql_base() + f"""SELECT sample_number, row_id, change_id, requested_by, approved_by,
  implemented_by, {_sql_dates()}, status, tested FROM s"""
SUMMARY_SQL = _sql_base() + f"""SELECT '{AUDIT_PERIOD}' AS audit_period, pop AS population,
  e AS emergency_changes, pop - e AS normal_changes, (SELECT count(*) FROM s) AS sample_size_selected,
  e AS targeted, k AS random_count, (SELECT count(*) FROM x) AS exceptions,
  'Illustrative risk-based sampling | Population: ' || pop || ' | Sample Size: ' || target
  || ' | Emergency (targeted): ' || e || ' | Random: ' || k || ' | Random seed: 42' AS sampling_method,
  DATE '2026-06-30' AS run_date FROM kk"""
QUALITY_SQL = _sql_base() + " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, 'null' AS issue, count(*) FILTER (WHERE {c} IS NULL) AS n FROM p"
     for c in ("change_id", "requested_by", "approved_by", "implemented_by", "status")]
    + [f"SELECT '{c}', 'missing_or_bad', count(*) FILTER (WHERE {t} IS NULL) FROM p"
       for c, t in (("request_date", "rts"), ("approval_date", "ats"), ("implementation_date", "its"))]
)
DUTY_MATRIX_SQL = _sql_base() + """, who AS (
  SELECT req AS person FROM p UNION SELECT app FROM p UNION SELECT imp FROM p)
SELECT person, count(*) FILTER (WHERE req = person) AS requested, count(*) FILTER (WHERE app = person) AS approved,
  count(*) FILTER (WHERE imp = person) AS implemented,
  count(*) FILTER (WHERE req = person AND app = person) AS requested_approved,
  count(*) FILTER (WHERE req = person AND imp = person) AS requested_implemented,
  count(*) FILTER (WHERE app = person AND imp = person) AS approved_implemented,
  count(*) FILTER (WHERE req = person AND app = person AND imp = person) AS all_three
FROM who JOIN p ON person IN (req, app, imp) WHERE person <> '' GROUP BY person"""


def _sql_completeness() -> str:
    from controlscope.plans import sql_parts as q
    return f"""WITH t AS (
  SELECT CAST(substr({q.strip('change_id')}, 5) AS BIGINT) AS number, min(logged_at) AS logged FROM change_log
  WHERE regexp_full_match({q.strip('change_id')}, '[Cc][Hh][Gg]-[0-9]{{1,18}}') GROUP BY 1),
s AS (SELECT *, lead(number) OVER w AS following, lead(logged) OVER w AS logged_after FROM t WINDOW w AS (ORDER BY number))
SELECT number + 1 AS first_missing, following - 1 AS last_missing, following - number - 1 AS missing,
  logged AS logged_before, logged_after FROM s WHERE following > number + 1"""


COMPLETENESS_SQL = _sql_completeness()
