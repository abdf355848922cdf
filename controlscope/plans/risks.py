"""Risk assessment: what risk remains after controls, and is it managed?

Likelihood and impact are coerced and validated; inherent score, control
factor and residual score are plain column arithmetic; rules flag ownerless,
uncontrolled, overdue and weakly controlled risks. The register is ranked
exactly without a single-partition window, and the inherent heat map is a
25-cell aggregate completed against a fixed grid.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from controlscope.functions.amounts import parse_number
from controlscope.functions.bands import RISK_BANDS, risk_rating
from controlscope.functions.dates import add_timestamps, iso_date_text, midnight, whole_days_floored
from controlscope.functions.text import norm
from controlscope.operators.fanout import Rule, fan_out, text
from controlscope.operators.profile import quality_profile, severity_counts
from controlscope.operators.ranking import global_rank
from controlscope.sources.tables import read_table, require_columns

TABLE = "risk_register"
REQUIRED = (
    "risk_id", "risk_description", "category", "likelihood", "impact", "control_description",
    "control_effectiveness", "owner", "mitigation_due_date", "status",
)

# Control effectiveness level -> share of inherent risk removed.
CONTROL_FACTORS: dict[str, float] = {
    "none": 0.0, "low": 0.25, "medium": 0.5, "high": 0.75, "full": 1.0,
}
LIKELIHOOD_LABELS = ("Rare", "Unlikely", "Possible", "Likely", "Almost Certain")
IMPACT_LABELS = ("Negligible", "Minor", "Moderate", "Major", "Critical")
SCALE_MIN, SCALE_MAX = 1, 5

NO_OWNER = "No Owner Assigned"
NO_CONTROLS = "No Controls in Place"
OVERDUE = "Overdue Mitigation"
WEAK_CONTROLS = "High Residual Risk — Weak Controls"
STALE = "Stale Open Risk — 90+ Days Overdue"

CLOSED_STATUSES = ("closed", "resolved")


@dataclass(frozen=True)
class RiskConfig:
    as_of: dt.datetime | Column = dt.datetime(2026, 6, 30)
    weak_residual: float = 10.0
    overdue_high_days: int = 30
    overdue_critical_days: int = 90
    stale_days: int = 90


def _in_scale(c: Column) -> Column:
    return F.coalesce(c.between(SCALE_MIN, SCALE_MAX), F.lit(False))


def _label(value: str, labels: Sequence[str]) -> Column:
    """Scale label of a whole value 1..5 of the named column; null otherwise."""
    arms = " ".join(f"WHEN {value} = {i} THEN '{lab}'" for i, lab in enumerate(labels, start=1))
    return F.expr(f"CASE WHEN {value} = floor({value}) THEN CASE {arms} END END")


def coerce(df: DataFrame) -> DataFrame:
    """Numeric likelihood and impact with range flags; nothing dropped."""
    lik, imp = parse_number("likelihood"), parse_number("impact")
    return df.select(
        "*",
        lik.alias("likelihood_num"), imp.alias("impact_num"),
    ).select(
        "*",
        _in_scale(F.col("likelihood_num")).alias("likelihood_in_range"),
        _in_scale(F.col("impact_num")).alias("impact_in_range"),
    )


def score(df: DataFrame, cfg: RiskConfig = RiskConfig()) -> DataFrame:
    """Coerce, keep valid rows, and add scores, ratings, labels and the
    overdue facts."""
    c = coerce(df)
    valid = add_timestamps(
        c.where(F.col("likelihood_in_range") & F.col("impact_in_range")),
        {"due_ts": "mitigation_due_date"},
    )
    lik, imp = F.col("likelihood_num"), F.col("impact_num")
    eff = norm("control_effectiveness")
    factor_map = F.create_map(*[x for k, v in CONTROL_FACTORS.items() for x in (F.lit(k), F.lit(v))])
    factor = F.coalesce(F.try_element_at(factor_map, eff), F.lit(0.0))
    inherent = lik * imp
    residual = F.bround(inherent * (F.lit(1.0) - factor), 1)
    due = F.col("due_ts")
    days_late = F.coalesce(whole_days_floored(due, midnight(cfg.as_of)), F.lit(0))
    return valid.select(
        "*",
        inherent.alias("inherent_score"),
        factor.alias("control_factor"),
        (factor * 100).cast("int").alias("risk_reduction_pct"),
        residual.alias("residual_score"),
        _label("likelihood_num", LIKELIHOOD_LABELS).alias("likelihood_label"),
        _label("impact_num", IMPACT_LABELS).alias("impact_label"),
        eff.alias("_eff"),
        norm("status").alias("_status"),
        days_late.alias("days_late"),
    ).select(
        "*",
        risk_rating("inherent_score").alias("inherent_rating"),
        risk_rating("residual_score").alias("residual_rating"),
        (F.col("due_ts").isNotNull() & (F.col("days_late") > 0)
         & ~F.col("_status").isin(*CLOSED_STATUSES)).alias("is_overdue"),
    )


def rank_order() -> list[Column]:
    """Residual score desc, then risk_id and row_id ascending (nulls first)."""
    return [F.col("residual_score").desc(), F.col("risk_id").asc(), F.col("row_id").asc()]
REGISTER_COLUMNS = (
    "rank", "row_id", "risk_id", "risk_description", "category", "likelihood",
    "likelihood_label", "impact", "impact_label", "inherent_score", "inherent_rating",
    "control_description", "control_effectiveness", "control_factor", "risk_reduction_pct",
    "residual_score", "residual_rating", "owner", "mitigation_due_date", "status",
)


def display(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """What the register shows of every risk, without its rank."""
    return scored.select(
        *keys, "row_id", "risk_id", "risk_description", "category",
        F.col("likelihood_num").alias("likelihood"), "likelihood_label",
        F.col("impact_num").alias("impact"), "impact_label",
        "inherent_score", "inherent_rating", "control_description", "control_effectiveness",
        "control_factor", "risk_reduction_pct", "residual_score", "residual_rating", "owner",
        iso_date_text("due_ts").alias("mitigation_due_date"), "status",
    )


def register(scored: DataFrame) -> DataFrame:
    """The ranked register: rank 1..n by residual desc, risk_id, row_id."""
    return global_rank(display(scored), rank_order()).select(*REGISTER_COLUMNS)


def rules(cfg: RiskConfig = RiskConfig()) -> list[Rule]:
    eff, days = F.col("_eff"), F.col("days_late")
    rid = F.coalesce(F.col("risk_id"), F.lit("(no id)"))
    return [
        Rule(NO_OWNER, norm("owner") == "", "High",
             text("Risk ", rid, " has no owner."),
             text("Assign an accountable owner to ", rid, ".")),
        Rule(NO_CONTROLS, (norm("control_description") == "") | eff.isin("", "none"), "High",
             text("Risk ", rid, " has no effective control recorded."),
             text("Design and document a control for ", rid, ".")),
        Rule(OVERDUE, F.col("is_overdue"),
             F.when(days > cfg.overdue_critical_days, "Critical")
             .when(days > cfg.overdue_high_days, "High").otherwise("Medium"),
             text("Mitigation of ", rid, " is ", days.cast("string"), " days past its due date ",
                  F.date_format("due_ts", "yyyy-MM-dd"), "."),
             text("Agree a new mitigation date for ", rid, " or escalate.")),
        Rule(WEAK_CONTROLS,
             (F.col("residual_score") >= cfg.weak_residual) & eff.isin("none", "low"), "Critical",
             text("Risk ", rid, " keeps a residual score of ", F.col("residual_score").cast("string"),
                  " with '", eff, "' controls."),
             text("Strengthen the controls over ", rid, " or accept the risk formally.")),
        Rule(STALE, (days > cfg.stale_days) & (F.col("_status") == "open"), "Critical",
             text("Risk ", rid, " is open and ", days.cast("string"), " days past its mitigation date."),
             text("Review whether ", rid, " is still managed.")),
    ]


EXCEPTION_COLUMNS = (
    "row_id", "risk_id", "description", "category", "residual_score", "residual_rating",
    "exception_type", "severity", "detail", "recommendation",
)


def exceptions(scored: DataFrame, cfg: RiskConfig = RiskConfig(),
               only: Sequence[str] | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """Exceptions over the valid rows, one row per (row, rule)."""
    chosen = [r for r in rules(cfg) if only is None or r.label in only]
    return fan_out(
        scored, chosen,
        [*keys, "row_id", "risk_id", F.col("risk_description").alias("description"), "category",
         "residual_score", "residual_rating"],
        type_col="exception_type", severity_col="severity", detail_col="detail",
    )


def _grid(spark: SparkSession) -> DataFrame:
    """The 25 likelihood x impact cells (fixed size)."""
    return (
        spark.range(SCALE_MIN, SCALE_MAX + 1).select(F.col("id").cast("int").alias("likelihood"))
        .crossJoin(spark.range(SCALE_MIN, SCALE_MAX + 1).select(F.col("id").cast("int").alias("impact")))
    )


def heat_map(scored: DataFrame) -> DataFrame:
    """All 25 cells with their count and risk ids in rank order.

    Ids are ordered inside each cell by the register's ranking key, so no
    global rank is needed; counts come from the same partial aggregate."""
    cells = scored.groupBy(
        F.floor("likelihood_num").cast("int").alias("likelihood"),
        F.floor("impact_num").cast("int").alias("impact"),
    ).agg(
        F.count("*").alias("risk_count"),
        F.sort_array(F.collect_list(F.struct(
            (-F.col("residual_score")).alias("r"), F.col("risk_id").alias("i"), F.col("row_id").alias("n")
        ))).alias("_members"),
    )
    grid = _grid(scored.sparkSession)
    # At most 25 cells, but their id arrays grow with the register: no
    # broadcast hint here; adaptive execution broadcasts only if measured small.
    return grid.join(cells, ["likelihood", "impact"], "left").select(
        "likelihood", "impact",
        (F.col("likelihood") * F.col("impact")).alias("inherent_score"),
        F.coalesce(F.col("risk_count"), F.lit(0)).cast("bigint").alias("risk_count"),
        F.coalesce(
            F.transform("_members", lambda m: F.coalesce(m["i"], F.lit(""))),
            F.array().cast("array<string>"),
        ).alias("risk_ids"),
    )


def heat_counts(scored: DataFrame) -> DataFrame:
    """The 25 cells with counts only (no id lists)."""
    cells = scored.groupBy(
        F.floor("likelihood_num").cast("int").alias("likelihood"),
        F.floor("impact_num").cast("int").alias("impact"),
    ).agg(F.count("*").alias("risk_count"))
    return _grid(scored.sparkSession).join(F.broadcast(cells), ["likelihood", "impact"], "left").select(
        "likelihood", "impact", F.coalesce("risk_count", F.lit(0)).cast("bigint").alias("risk_count")
    )


def heat_matrix(cells: DataFrame) -> DataFrame:
    """Likelihood 5 down to 1; for each impact k: score, rating and count."""
    cols = []
    for k in range(SCALE_MIN, SCALE_MAX + 1):
        score_k = F.col("likelihood") * k
        cols += [
            score_k.cast("int").alias(f"score_{k}"),
            risk_rating(score_k).alias(f"rating_{k}"),
            F.coalesce(F.col(f"_c{k}"), F.lit(0)).cast("bigint").alias(f"count_{k}"),
        ]
    wide = cells.groupBy("likelihood").agg(
        *[F.sum(F.when(F.col("impact") == k, F.col("risk_count"))).alias(f"_c{k}")
          for k in range(SCALE_MIN, SCALE_MAX + 1)]
    )
    label = _label("likelihood", LIKELIHOOD_LABELS)
    return wide.select("likelihood", label.alias("likelihood_label"), *cols).orderBy(
        F.col("likelihood").desc()
    )


def executive_summary(scored: DataFrame, exceptions_df: DataFrame, cfg: RiskConfig = RiskConfig(),
                      populations: DataFrame | None = None) -> DataFrame:
    """One row of headline figures over the valid rows. With ``populations``,
    one such row for each of its rows."""
    keys = populations.columns if populations is not None else []
    rating = F.col("residual_rating")
    main = scored.groupBy(*keys).agg(
        F.count("*").alias("total_risks"),
        *[F.count_if(rating == r).alias(f"residual_{r.lower()}")
          for r in ("Critical", "High", "Medium", "Low", "Unknown")],
        F.count_if(F.col("_eff").isin("none", "")).alias("no_controls"),
        F.count_if(norm("owner") == "").alias("no_owner"),
        F.bround(F.avg("inherent_score"), 1).alias("avg_inherent"),
        F.bround(F.avg("residual_score"), 1).alias("avg_residual"),
        F.bround(F.avg("risk_reduction_pct"), 0).cast("int").alias("avg_reduction_pct"),
    )
    exc = exceptions_df.groupBy(*keys).agg(
        F.count_if(F.col("exception_type").contains("Overdue")).alias("overdue_mitigations"),
        F.count_distinct(F.when(F.col("exception_type") == OVERDUE, F.col("row_id"))).alias("overdue_risks"),
        F.count("*").alias("total_exceptions"),
    )
    both = populations.join(main, keys, "left").join(exc, keys, "left") if keys else main.crossJoin(exc)
    counts = (
        "total_risks", "residual_critical", "residual_high", "residual_medium", "residual_low",
        "residual_unknown", "no_controls", "no_owner", "overdue_mitigations", "overdue_risks", "total_exceptions",
    )
    return both.select(
        *keys, midnight(cfg.as_of).cast("date").alias("report_date"),
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts],
        "avg_inherent", "avg_residual", "avg_reduction_pct",
    )


def quality(df: DataFrame) -> DataFrame:
    """Unreadable and out-of-range scales, invalid effectiveness, missing and
    unreadable due dates, and rows skipped as invalid."""
    c = add_timestamps(coerce(df), {"_due_ts": "mitigation_due_date"})
    lik, imp = F.col("likelihood_num"), F.col("impact_num")
    due_text = norm("mitigation_due_date")
    return quality_profile(c, [
        ("likelihood", "unparseable", F.col("likelihood").isNotNull() & lik.isNull()),
        ("likelihood", "out_of_range", lik.isNotNull() & ~F.col("likelihood_in_range")),
        ("impact", "unparseable", F.col("impact").isNotNull() & imp.isNull()),
        ("impact", "out_of_range", imp.isNotNull() & ~F.col("impact_in_range")),
        ("control_effectiveness", "invalid", ~norm("control_effectiveness").isin(*CONTROL_FACTORS)),
        ("mitigation_due_date", "missing", due_text == ""),
        ("mitigation_due_date", "unparseable",
         (due_text != "") & F.col("_due_ts").isNull()),
        ("row", "skipped", ~(F.col("likelihood_in_range") & F.col("impact_in_range"))),
    ])


def risk_assessment(df: DataFrame, cfg: RiskConfig = RiskConfig()) -> dict[str, DataFrame]:
    """The whole assessment as a bundle of lazy tables."""
    require_columns(df, REQUIRED, "risk register")
    scored = score(df, cfg)
    exc = exceptions(scored, cfg)
    return {
        "quality": quality(df),
        "scored_register": register(scored),
        "exceptions": exc,
        "heat_map": heat_map(scored),
        "summary": executive_summary(scored, exc, cfg),
        "severity": severity_counts(exc, "severity"),
    }


# Table-level entry points: (spark, folder holding the export tables).

def _load(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return score(_load(spark, folder))


def coerce_scale_job(spark: SparkSession, folder: str) -> DataFrame:
    return coerce(_load(spark, folder)).select(
        "row_id", F.col("likelihood_num").alias("likelihood"), F.col("impact_num").alias("impact"),
        "likelihood_in_range", "impact_in_range",
    )


def valid_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder).select(
        "row_id", "risk_id", F.col("likelihood_num").alias("likelihood"),
        F.col("impact_num").alias("impact"),
    )


def rating_bands_job(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder).select("row_id", "inherent_score", "inherent_rating")


def inherent_job(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder).select("row_id", "risk_id", "inherent_score", "inherent_rating")


def control_factor_job(spark: SparkSession, folder: str) -> DataFrame:
    eff = norm("control_effectiveness")
    factor_map = F.create_map(*[x for k, v in CONTROL_FACTORS.items() for x in (F.lit(k), F.lit(v))])
    factor = F.coalesce(F.try_element_at(factor_map, eff), F.lit(0.0))
    return _load(spark, folder).select(
        "row_id", "control_effectiveness", factor.alias("control_factor"),
        (factor * 100).cast("int").alias("risk_reduction_pct"),
    )


def residual_job(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder).select(
        "row_id", "inherent_score", "inherent_rating", "control_factor", "residual_score",
        "residual_rating",
    )


def labels_job(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder).select("row_id", "likelihood_label", "impact_label")


def scored_register_job(spark: SparkSession, folder: str) -> DataFrame:
    return register(_scored(spark, folder))


def overdue_days_job(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder).select("row_id", "days_late", "is_overdue")


def _rule_job(spark: SparkSession, folder: str, label: str) -> DataFrame:
    return exceptions(_scored(spark, folder), only=[label]).select(
        "row_id", "risk_id", "residual_score", "exception_type", "severity"
    )


def no_owner_job(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_job(spark, folder, NO_OWNER)


def no_controls_job(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_job(spark, folder, NO_CONTROLS)


def overdue_job(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_job(spark, folder, OVERDUE)


def weak_controls_job(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_job(spark, folder, WEAK_CONTROLS)


def stale_job(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_job(spark, folder, STALE)


def exceptions_job(spark: SparkSession, folder: str) -> DataFrame:
    return exceptions(_scored(spark, folder))


def heat_map_job(spark: SparkSession, folder: str) -> DataFrame:
    return heat_map(_scored(spark, folder))


def heat_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return heat_matrix(heat_counts(_scored(spark, folder)))


def summary_job(spark: SparkSession, folder: str) -> DataFrame:
    scored = _scored(spark, folder)
    return executive_summary(scored, exceptions(scored))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality(_load(spark, folder))


def format_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    return add_timestamps(_load(spark, folder), {"_due_ts": "mitigation_due_date"}).select(
        "row_id", iso_date_text("_due_ts").alias("due_date_text")
    )


# DuckDB statements of what the queries return, written independently of the
# Spark code above and used as checks in the tests.

def _sql_base() -> str:
    from controlscope.plans import sql_parts as q
    factors = " ".join(f"WHEN '{k}' THEN {v}" for k, v in CONTROL_FACTORS.items())
    lik_labels = " ".join(f"WHEN {i} THEN '{v}'" for i, v in enumerate(LIKELIHOOD_LABELS, start=1))
    imp_labels = " ".join(f"WHEN {i} THEN '{v}'" for i, v in enumerate(IMPACT_LABELS, start=1))
    eff = q.norm("control_effectiveness")
    return f"""
WITH c AS (
  SELECT *, {q.number('likelihood')} AS lik, {q.number('impact')} AS imp FROM risk_register),
c2 AS (
  SELECT *, coalesce(lik BETWEEN 1 AND 5, false) AS lik_ok, coalesce(imp BETWEEN 1 AND 5, false) AS imp_ok FROM c),
v AS (
  SELECT *, lik * imp AS inherent, CAST(CASE {eff} {factors} ELSE 0.0 END AS DOUBLE) AS factor,
    {eff} AS eff, {q.norm('status')} AS st, {q.ts('mitigation_due_date')} AS due
  FROM c2 WHERE lik_ok AND imp_ok),
s AS (
  SELECT *, round_even(inherent * (1 - factor), 1) AS residual,
    CAST(coalesce(floor((epoch({q.AS_OF_TS}) - epoch(due)) / 86400), 0) AS INTEGER) AS days_late,
    CASE WHEN lik = floor(lik) THEN CASE CAST(lik AS INTEGER) {lik_labels} END END AS lik_label,
    CASE WHEN imp = floor(imp) THEN CASE CAST(imp AS INTEGER) {imp_labels} END END AS imp_label
  FROM v),
sc AS (
  SELECT *, {q.rating('inherent')} AS inherent_rating, {q.rating('residual')} AS residual_rating,
    (due IS NOT NULL AND days_late > 0 AND st NOT IN ('closed', 'resolved')) AS overdue
  FROM s),
x AS (
  SELECT row_id, risk_id, residual AS residual_score, '{NO_OWNER}' AS exception_type, 'High' AS severity
    FROM sc WHERE {q.norm('owner')} = ''
  UNION ALL SELECT row_id, risk_id, residual, '{NO_CONTROLS}', 'High'
    FROM sc WHERE {q.norm('control_description')} = '' OR eff IN ('', 'none')
  UNION ALL SELECT row_id, risk_id, residual, '{OVERDUE}',
    CASE WHEN days_late > 90 THEN 'Critical' WHEN days_late > 30 THEN 'High' ELSE 'Medium' END
    FROM sc WHERE overdue
  UNION ALL SELECT row_id, risk_id, residual, '{WEAK_CONTROLS}', 'Critical'
    FROM sc WHERE residual >= 10 AND eff IN ('none', 'low')
  UNION ALL SELECT row_id, risk_id, residual, '{STALE}', 'Critical' FROM sc WHERE days_late > 90 AND st = 'open'),
reg AS (
  SELECT row_number() OVER (ORDER BY residual DESC, risk_id ASC NULLS FIRST, row_id ASC) AS rank, * FROM sc),
grid AS (SELECT l.i AS likelihood, m.i AS impact FROM range(1, 6) l(i), range(1, 6) m(i)),
cells AS (
  SELECT CAST(floor(lik) AS INTEGER) AS likelihood, CAST(floor(imp) AS INTEGER) AS impact, count(*) AS n,
    list(coalesce(risk_id, '') ORDER BY rank) AS ids
  FROM reg GROUP BY 1, 2),
hm AS (
  SELECT CAST(g.likelihood AS INTEGER) AS likelihood, CAST(g.impact AS INTEGER) AS impact,
    CAST(g.likelihood * g.impact AS INTEGER) AS inherent_score, coalesce(c.n, 0) AS risk_count,
    coalesce(c.ids, []) AS risk_ids
  FROM grid g LEFT JOIN cells c ON c.likelihood = g.likelihood AND c.impact = g.impact)
"""


def _sql_rule(label: str) -> str:
    return _sql_base() + f"SELECT * FROM x WHERE exception_type = '{label}'"


def _sql_format_dates() -> str:
    from controlscope.plans import sql_parts as q
    return f"SELECT row_id, {q.iso(q.ts('mitigation_due_date'))} AS due_date_text FROM risk_register"


def _sql_control_factor() -> str:
    from controlscope.plans import sql_parts as q
    factors = " ".join(f"WHEN '{k}' THEN {v}" for k, v in CONTROL_FACTORS.items())
    f = f"CAST(CASE {q.norm('control_effectiveness')} {factors} ELSE 0.0 END AS DOUBLE)"
    return (f"SELECT row_id, control_effectiveness, {f} AS control_factor, "
            f"CAST({f} * 100 AS INTEGER) AS risk_reduction_pct FROM risk_register")


def _sql_matrix() -> str:
    from controlscope.plans import sql_parts as q
    cols = []
    for k in range(1, 6):
        cols.append(f"CAST(likelihood * {k} AS INTEGER) AS score_{k}")
        cols.append(f"{q.rating(f'likelihood * {k}')} AS rating_{k}")
        cols.append(f"sum(risk_count) FILTER (WHERE impact = {k}) AS count_{k}")
    labels = " ".join(f"WHEN {i} THEN '{v}'" for i, v in enumerate(LIKELIHOOD_LABELS, start=1))
    return _sql_base() + f"""SELECT likelihood, CASE likelihood {labels} END AS likelihood_label,
  {", ".join(cols)} FROM hm GROUP BY likelihood"""


def _sql_quality() -> str:
    from controlscope.plans import sql_parts as q
    levels = ", ".join(f"'{k}'" for k in CONTROL_FACTORS)
    due = q.norm("mitigation_due_date")
    return _sql_base() + f"""
SELECT 'likelihood' AS column_name, 'unparseable' AS issue, count(*) FILTER (WHERE likelihood IS NOT NULL AND lik IS NULL) AS n FROM c2
UNION ALL SELECT 'likelihood', 'out_of_range', count(*) FILTER (WHERE lik IS NOT NULL AND NOT lik_ok) FROM c2
UNION ALL SELECT 'impact', 'unparseable', count(*) FILTER (WHERE impact IS NOT NULL AND imp IS NULL) FROM c2
UNION ALL SELECT 'impact', 'out_of_range', count(*) FILTER (WHERE imp IS NOT NULL AND NOT imp_ok) FROM c2
UNION ALL SELECT 'control_effectiveness', 'invalid',
  count(*) FILTER (WHERE {q.norm('control_effectiveness')} NOT IN ({levels})) FROM c2
UNION ALL SELECT 'mitigation_due_date', 'missing', count(*) FILTER (WHERE {due} = '') FROM c2
UNION ALL SELECT 'mitigation_due_date', 'unparseable',
  count(*) FILTER (WHERE {due} <> '' AND {q.ts('mitigation_due_date')} IS NULL) FROM c2
UNION ALL SELECT 'row', 'skipped', count(*) FILTER (WHERE NOT (lik_ok AND imp_ok)) FROM c2"""


COERCE_SCALE_SQL = _sql_base() + """SELECT row_id, lik AS likelihood, imp AS impact,
  lik_ok AS likelihood_in_range, imp_ok AS impact_in_range FROM c2"""
VALID_ROWS_SQL = _sql_base() + "SELECT row_id, risk_id, lik AS likelihood, imp AS impact FROM sc"
RATING_BANDS_SQL = _sql_base() + "SELECT row_id, inherent AS inherent_score, inherent_rating FROM sc"
INHERENT_SQL = _sql_base() + "SELECT row_id, risk_id, inherent AS inherent_score, inherent_rating FROM sc"
CONTROL_FACTOR_SQL = _sql_control_factor()
RESIDUAL_SQL = _sql_base() + """SELECT row_id, inherent AS inherent_score, inherent_rating,
  factor AS control_factor, residual AS residual_score, residual_rating FROM sc"""
LABELS_SQL = _sql_base() + "SELECT row_id, lik_label AS likelihood_label, imp_label AS impact_label FROM sc"
SCORED_REGISTER_SQL = _sql_base() + """SELECT rank, row_id, risk_id, risk_description, category,
  lik AS likelihood, lik_label AS likelihood_label, imp AS impact, imp_label AS impact_label,
  inherent AS inherent_score, inherent_rating, control_description, control_effectiveness,
  factor AS control_factor, CAST(factor * 100 AS INTEGER) AS risk_reduction_pct,
  residual AS residual_score, residual_rating, owner,
  coalesce(strftime(due, '%Y-%m-%d'), '') AS mitigation_due_date, status FROM reg"""
OVERDUE_DAYS_SQL = _sql_base() + "SELECT row_id, days_late, overdue AS is_overdue FROM sc"
NO_OWNER_SQL = _sql_rule(NO_OWNER)
NO_CONTROLS_SQL = _sql_rule(NO_CONTROLS)
OVERDUE_SQL = _sql_rule(OVERDUE)
WEAK_CONTROLS_SQL = _sql_rule(WEAK_CONTROLS)
STALE_SQL = _sql_rule(STALE)
HEAT_MAP_SQL = _sql_base() + "SELECT * FROM hm"
HEAT_MATRIX_SQL = _sql_matrix()
SUMMARY_SQL = _sql_base() + f"""SELECT DATE '2026-06-30' AS report_date, count(*) AS total_risks,
  count(*) FILTER (WHERE residual_rating = 'Critical') AS residual_critical,
  count(*) FILTER (WHERE residual_rating = 'High') AS residual_high,
  count(*) FILTER (WHERE residual_rating = 'Medium') AS residual_medium,
  count(*) FILTER (WHERE residual_rating = 'Low') AS residual_low,
  count(*) FILTER (WHERE residual_rating = 'Unknown') AS residual_unknown,
  count(*) FILTER (WHERE eff IN ('none', '')) AS no_controls,
  count(*) FILTER (WHERE {{owner}} = '') AS no_owner,
  (SELECT count(*) FROM x WHERE contains(exception_type, 'Overdue')) AS overdue_mitigations,
  (SELECT count(DISTINCT row_id) FROM x WHERE exception_type = '{OVERDUE}') AS overdue_risks,
  (SELECT count(*) FROM x) AS total_exceptions,
  round_even(avg(inherent), 1) AS avg_inherent, round_even(avg(residual), 1) AS avg_residual,
  CAST(round_even(avg(CAST(factor * 100 AS INTEGER)), 0) AS INTEGER) AS avg_reduction_pct
FROM sc"""
QUALITY_SQL = _sql_quality()
FORMAT_DATES_SQL = _sql_format_dates()


def _fill_owner() -> str:
    from controlscope.plans import sql_parts as q
    return SUMMARY_SQL.replace("{owner}", q.norm("owner"))


SUMMARY_SQL = _fill_owner()


def heat_members(ranked: DataFrame) -> DataFrame:
    """Heat-map membership as rows, from the ranked register: one row per valid
    risk with its cell and rank. Unlike the id arrays of ``heat_map``, this form
    never gathers a crowded cell into one row."""
    return ranked.select(
        F.floor("likelihood").cast("int").alias("likelihood"), F.floor("impact").cast("int").alias("impact"),
        F.col("rank").alias("register_rank"), "row_id",
        F.coalesce(F.col("risk_id"), F.lit("")).alias("risk_id"),
    )


def heat_members_job(spark: SparkSession, folder: str) -> DataFrame:
    return heat_members(register(_scored(spark, folder)))
