"""Receivables aging: how late is the money owed, and who owes it?

The export is cleansed (header aliases, multi-format dates, accounting
amounts), reduced to open items, aged into buckets and rolled up per
customer in one aggregate that also carries the bucket pivot. Customers are
ranked exactly without a single-partition window, and customers holding a
large share of overdue exposure are flagged against a one-row total.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from controlscope.functions.amounts import MONEY, parse_amount
from controlscope.functions.bands import AGING_LABELS, aging_bucket
from controlscope.functions.dates import add_dates, iso_date_text, midnight
from controlscope.functions.text import norm, strip_ws
from controlscope.operators.fanout import Rule, fan_out, text
from controlscope.operators.profile import quality_profile, severity_counts
from controlscope.operators.ranking import global_rank
from controlscope.session import checkpoint_root
from controlscope.sources.tables import read_table

TABLE = "ar_invoices"

# Accepted headers for each canonical field, compared after stripping and
# lower-casing; the first listed alias present wins.
ALIASES: dict[str, tuple[str, ...]] = {
    "customer": ("customer", "customer name", "client", "account"),
    "invoice_number": ("invoice_number", "invoice", "invoice number", "invoice #", "document number"),
    "invoice_date": ("invoice_date", "date", "document date"),
    "due_date": ("due_date", "due date", "due", "payment due date"),
    "balance": ("balance", "amount", "open amount", "invoice amount"),
    "status": ("status", "invoice status", "payment status"),
}
OPTIONAL = ("invoice_date",)
FIELDS = tuple(ALIASES)

OPEN_STATUSES = ("", "open", "outstanding", "unpaid", "pending", "active")
UNKNOWN_CUSTOMER = "Unknown Customer"
UNKNOWN_INVOICE = "Unknown Invoice"

MISSING_DUE = "Missing Due Date"
CREDIT = "Credit Balance / Negative AR"
SEVERELY_AGED = "Severely Aged Receivable"
SIGNIFICANTLY_OVERDUE = "Significantly Overdue Receivable"
CONCENTRATION = "Concentration Risk — High Overdue Exposure"
CUSTOMER_LEVEL = "— (Customer Level)"

# Bucket label -> customer-summary column name.
BUCKET_COLUMNS: dict[str, str] = {
    "Current": "current",
    "1-30": "d1_30",
    "31-60": "d31_60",
    "61-90": "d61_90",
    "91-120": "d91_120",
    "120+": "d120_plus",
    "Unknown": "unknown",
}


@dataclass(frozen=True)
class AgingConfig:
    as_of: dt.date | Column = dt.date(2026, 6, 30)
    threshold_pct: float = 20.0
    critical_pct: float = 35.0
    top: int = 10
    severe_days: int = 120
    significant_days: int = 90


def resolve_columns(columns: Sequence[str]) -> dict[str, str | None]:
    """Map each canonical field to the first matching header, or None.

    Headers are compared after removing a byte-order mark, stripping and
    lower-casing; the returned value is the header as written."""
    cleaned = {}
    for c in columns:
        key = c.replace("﻿", "").strip().lower()
        cleaned.setdefault(key, c)
    found: dict[str, str | None] = {}
    for field, aliases in ALIASES.items():
        found[field] = next((cleaned[a] for a in aliases if a in cleaned), None)
    return found


def missing_fields(resolved: dict[str, str | None]) -> list[str]:
    return [f for f in FIELDS if resolved.get(f) is None and f not in OPTIONAL]


def conform(df: DataFrame, passthrough: Sequence[str] = ("row_id",)) -> DataFrame:
    """Rename aliased headers to the canonical fields; a missing optional
    date becomes a typed null; a missing required field fails by name.
    ``passthrough`` columns are kept in front unchanged."""
    resolved = resolve_columns([c for c in df.columns if c not in passthrough])
    missing = missing_fields(resolved)
    if missing:
        raise ValueError(f"receivables export is missing required fields: {', '.join(missing)}")
    cols = [F.col(c) for c in passthrough if c in df.columns]
    for field in FIELDS:
        src = resolved[field]
        cols.append(F.col(f"`{src}`").alias(field) if src else F.lit(None).cast("string").alias(field))
    return df.select(*cols)


def normalize(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Canonical receivables table: one row per input row, none dropped.

    Customer and invoice are stripped (case kept; null becomes a fixed
    label), dates and amounts cleansed, status normalised."""
    src = add_dates(conform(df, passthrough=(*keys, "row_id")),
                    {"_invoice_dt": "invoice_date", "_due_dt": "due_date"})
    return src.select(
        *[F.col(k) for k in keys],
        "row_id",
        F.coalesce(strip_ws("customer"), F.lit(UNKNOWN_CUSTOMER)).alias("customer"),
        F.coalesce(strip_ws("invoice_number"), F.lit(UNKNOWN_INVOICE)).alias("invoice_number"),
        F.col("_invoice_dt").alias("invoice_date"),
        F.col("_due_dt").alias("due_date"),
        parse_amount("balance").alias("balance"),
        norm("status").alias("status"),
    )


def open_items(normalized: DataFrame) -> DataFrame:
    """Recognised open status and a non-zero balance; credits stay."""
    return normalized.where(F.col("status").isin(*OPEN_STATUSES) & (F.col("balance") != 0))


def aged(open_df: DataFrame, cfg: AgingConfig = AgingConfig()) -> DataFrame:
    """Add signed days past due, the overdue flag and the aging bucket."""
    days = F.datediff(midnight(cfg.as_of), F.col("due_date")).cast("int")
    return open_df.select(
        "*",
        days.alias("days_past_due"),
        F.coalesce(days > 0, F.lit(False)).alias("is_overdue"),
        aging_bucket(days).alias("aging_bucket"),
    )


def prepared(df: DataFrame, cfg: AgingConfig = AgingConfig()) -> DataFrame:
    return aged(open_items(normalize(df)), cfg)


def _money_sum(c: Column) -> Column:
    return F.sum(c).cast(MONEY)


def rollup(aged_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per customer: count, net balance, positive overdue balance, oldest
    days, positive exposure and the net balance of every bucket (0 if empty).

    One hash aggregate with map-side partial aggregation, so a customer
    holding a large share of the invoices costs one row per map task."""
    bal = F.col("balance")
    zero = F.lit(0).cast(MONEY)
    buckets = [
        _money_sum(F.when(F.col("aging_bucket") == label, bal).otherwise(zero)).alias(name)
        for label, name in BUCKET_COLUMNS.items()
    ]
    return aged_df.groupBy(*keys, "customer").agg(
        F.count("*").alias("invoice_count"),
        _money_sum(bal).alias("total_balance"),
        _money_sum(F.when(F.col("is_overdue") & (bal > 0), bal).otherwise(zero)).alias("overdue_balance"),
        F.max("days_past_due").alias("max_days_past_due"),
        _money_sum(F.when(bal > 0, bal).otherwise(zero)).alias("positive_balance"),
        *buckets,
    )


def kept_rollup(aged_df: DataFrame) -> DataFrame:
    """The roll-up, computed once and checkpointed: a row per customer, for
    jobs that read it several times."""
    checkpoint_root(aged_df.sparkSession)
    return rollup(aged_df).checkpoint(eager=True)


def rank_order() -> list[Column]:
    """Overdue balance desc, net balance desc, customer by code point."""
    return [F.col("overdue_balance").desc(), F.col("total_balance").desc(), F.col("customer").asc()]
SUMMARY_COLUMNS = (
    "rank", "customer", "invoice_count", "total_balance", "overdue_balance", "max_days_past_due",
    *BUCKET_COLUMNS.values(),
)


def customer_summary(rollup_df: DataFrame) -> DataFrame:
    """Every customer ranked 1..n by overdue then net balance, then name."""
    return global_rank(rollup_df, rank_order()).select(*SUMMARY_COLUMNS)


def top_customers(rollup_df: DataFrame, top: int) -> DataFrame:
    """The first ``top`` customers of the ranking (a per-partition top-k)."""
    head = rollup_df.orderBy(*rank_order()).limit(top)
    return head.select(
        F.row_number().over(Window.orderBy(*rank_order())).cast("int").alias("rank"),
        "customer", "overdue_balance", "total_balance",
    )


def concentration(rollup_df: DataFrame, cfg: AgingConfig = AgingConfig(),
                  keys: Sequence[str] = ()) -> DataFrame:
    """Customers whose positive overdue balance is at least ``threshold_pct``
    of all positive open balances; Critical from ``critical_pct``.

    The exposure total is a one-row aggregate (per population when ``keys``
    are given) joined back to the customers; the comparison is exact decimal
    arithmetic."""
    totals = rollup_df.groupBy(*keys).agg(_money_sum(F.col("positive_balance")).alias("exposure"))
    joined = (
        rollup_df.crossJoin(F.broadcast(totals)) if not keys
        else rollup_df.join(totals, list(keys))
    )
    overdue, exposure = F.col("overdue_balance"), F.col("exposure")
    hundred = F.lit(100)
    return joined.where(
        (exposure > 0) & (overdue > 0) & (overdue * hundred >= exposure * F.lit(cfg.threshold_pct).cast("decimal(10,4)"))
    ).select(
        *keys, "customer", "overdue_balance", "exposure",
        (overdue.cast("double") * 100.0 / exposure.cast("double")).alias("pct"),
        "max_days_past_due",
        F.lit(CONCENTRATION).alias("finding_type"),
        F.when(overdue * hundred >= exposure * F.lit(cfg.critical_pct).cast("decimal(10,4)"), "Critical")
        .otherwise("High").alias("risk_rating"),
    )


def invoice_rules(cfg: AgingConfig = AgingConfig()) -> list[Rule]:
    days, bal = F.col("days_past_due"), F.col("balance")
    inv = F.col("invoice_number")
    return [
        Rule(MISSING_DUE, F.col("due_date").isNull(), "High",
             text("Invoice ", inv, " for ", F.col("customer"), " has no usable due date."),
             text("Obtain the payment terms for ", inv, " and correct the due date.")),
        Rule(CREDIT, bal < 0, "Medium",
             text("Invoice ", inv, " carries a credit balance of ", F.format_number(bal, 2), "."),
             text("Apply or refund the credit on ", inv, ", or reclassify it.")),
        Rule(SEVERELY_AGED, (days > cfg.severe_days) & (bal > 0), "Critical",
             text("Invoice ", inv, " is ", days.cast("string"), " days past due with ",
                  F.format_number(bal, 2), " open."),
             text("Assess collectability of ", inv, " and consider a specific allowance.")),
        Rule(SIGNIFICANTLY_OVERDUE,
             (days > cfg.significant_days) & (days <= cfg.severe_days) & (bal > 0), "High",
             text("Invoice ", inv, " is ", days.cast("string"), " days past due with ",
                  F.format_number(bal, 2), " open."),
             text("Escalate collection of ", inv, " with the customer.")),
    ]


EXCEPTION_COLUMNS = (
    "row_id", "customer", "invoice_number", "balance", "days_past_due", "aging_bucket",
    "finding_type", "risk_rating", "detail", "recommendation",
)


def invoice_findings(aged_df: DataFrame, cfg: AgingConfig = AgingConfig(),
                     only: Sequence[str] | None = None, keys: Sequence[str] = ()) -> DataFrame:
    chosen = [r for r in invoice_rules(cfg) if only is None or r.label in only]
    return fan_out(
        aged_df, chosen,
        [*keys, "row_id", "customer", "invoice_number", "balance", "days_past_due", "aging_bucket"],
        detail_col="detail",
    )


def concentration_findings(conc: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return conc.select(
        *keys,
        F.lit(None).cast("bigint").alias("row_id"), "customer",
        F.lit(CUSTOMER_LEVEL).alias("invoice_number"),
        F.col("overdue_balance").alias("balance"),
        F.col("max_days_past_due").alias("days_past_due"),
        F.lit("Multiple").alias("aging_bucket"),
        "finding_type", "risk_rating",
        text(F.col("customer"), " holds ", F.format_number("overdue_balance", 2),
             " overdue, ", F.format_number(F.col("pct"), 1), "% of positive receivables.").alias("detail"),
        text("Review the credit limit and collection plan for ", F.col("customer"), ".").alias("recommendation"),
    )


def exceptions(aged_df: DataFrame, rollup_df: DataFrame, cfg: AgingConfig = AgingConfig(),
               keys: Sequence[str] = ()) -> DataFrame:
    """Invoice findings followed by customer-level concentration findings."""
    return invoice_findings(aged_df, cfg, keys=keys).unionByName(
        concentration_findings(concentration(rollup_df, cfg, keys), keys)
    )


def bucket_totals(aged_df: DataFrame) -> DataFrame:
    """Seven rows, one per bucket: invoice count and net balance (0 if empty)."""
    zero = F.lit(0).cast(MONEY)
    aggs = []
    for i, label in enumerate(AGING_LABELS):
        hit = F.col("aging_bucket") == label
        aggs += [F.count_if(hit).alias(f"_n{i}"),
                 F.coalesce(_money_sum(F.when(hit, F.col("balance"))), zero).alias(f"_b{i}")]
    one = aged_df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(label).alias("aging_bucket"), F.col(f"_n{i}").cast("bigint").alias("invoice_count"),
                 F.col(f"_b{i}").alias("net_balance"))
        for i, label in enumerate(AGING_LABELS)
    ])
    return one.select(F.inline(entries))


def executive_summary(rollup_df: DataFrame, exceptions_df: DataFrame, cfg: AgingConfig = AgingConfig(),
                      populations: DataFrame | None = None) -> DataFrame:
    """One row: as-of date, open invoices, customers, balances, the count of
    High and Critical findings and the top-ranked customer. With
    ``populations``, one such row for each of its rows."""
    keys = populations.columns if populations is not None else []
    zero, none = F.lit(0).cast(MONEY), F.lit(0).cast("bigint")
    totals = rollup_df.groupBy(*keys).agg(
        F.coalesce(F.sum("invoice_count"), F.lit(0)).cast("bigint").alias("open_invoices"),
        F.count("*").alias("customers"),
        F.coalesce(_money_sum(F.col("total_balance")), zero).alias("total_open_balance"),
        F.coalesce(_money_sum(F.col("positive_balance")), zero).alias("positive_exposure"),
        F.coalesce(_money_sum(F.col("overdue_balance")), zero).alias("overdue_positive_balance"),
        F.min(F.struct(
            (-F.col("overdue_balance")).alias("o"), (-F.col("total_balance")).alias("t"),
            F.col("customer").alias("c"),
        )).alias("_top"),
    )
    high = exceptions_df.groupBy(*keys).agg(
        F.count_if(F.col("risk_rating").isin("High", "Critical")).alias("high_critical_findings")
    )
    both = populations.join(totals, keys, "left").join(high, keys, "left") if keys else totals.crossJoin(high)
    return both.select(
        *keys, midnight(cfg.as_of).cast("date").alias("as_of_date"),
        *[F.coalesce(c, none).alias(c) for c in ("open_invoices", "customers")],
        *[F.coalesce(c, zero).alias(c) for c in ("total_open_balance", "positive_exposure", "overdue_positive_balance")],
        F.coalesce("high_critical_findings", none).alias("high_critical_findings"),
        F.coalesce(F.col("_top.c"), F.lit("")).alias("top_customer"),
    )


def invoice_listing(aged_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return aged_df.select(
        *keys, "row_id", "customer", "invoice_number",
        iso_date_text("invoice_date").alias("invoice_date"),
        iso_date_text("due_date").alias("due_date"),
        "balance", "status", "days_past_due", "aging_bucket",
    )


def quality(normalized: DataFrame) -> DataFrame:
    """Before the open-item filter: unusable due dates and zero balances."""
    return quality_profile(normalized, [
        ("due_date", "missing_or_bad", F.col("due_date").isNull()),
        ("balance", "zero_or_bad", F.col("balance") == 0),
    ])


def duplicate_invoices(normalized: DataFrame) -> DataFrame:
    """Invoices recorded more than once, with the open balance of the repeats.

    Rows of one customer and invoice number (in lower case) are copies of one
    invoice, whatever else differs. The lowest row_id is the original. The
    copies are counted by a hash aggregate; only the originals of repeated
    invoices are joined back, to leave their own balance out."""
    is_open = F.col("status").isin(*OPEN_STATUSES) & (F.col("balance") != 0)
    rows = normalized.where(~F.col("invoice_number").isin("", UNKNOWN_INVOICE)).select(
        "row_id", "customer", F.lower("invoice_number").alias("invoice_number"),
        is_open.cast("int").alias("_open"),
        F.when(is_open, F.col("balance")).otherwise(F.lit(0).cast(MONEY)).alias("_balance"),
    )
    repeated = rows.groupBy("customer", "invoice_number").agg(
        F.min("row_id").alias("original_row_id"), F.count("*").alias("copies"),
        F.sum("_open").alias("_all_open"), F.sum("_balance").alias("_all_balance"),
    ).where((F.col("copies") > 1) & (F.col("_all_open") > 0))
    originals = rows.select(F.col("row_id").alias("original_row_id"), "_open", "_balance")
    open_repeats = F.col("_all_open") - F.col("_open")
    return repeated.join(originals, "original_row_id").where(open_repeats > 0).select(
        "customer", "invoice_number", "original_row_id", "copies", open_repeats.alias("open_repeats"),
        (F.col("_all_balance") - F.col("_balance")).cast(MONEY).alias("overstated_balance"),
    )


def aging_report(df: DataFrame, cfg: AgingConfig = AgingConfig()) -> dict[str, DataFrame]:
    """The whole aging report as a bundle of lazy tables."""
    norm_df = normalize(df)
    aged_df = aged(open_items(norm_df), cfg)
    roll = rollup(aged_df)
    exc = exceptions(aged_df, roll, cfg)
    return {
        "quality": quality(norm_df),
        "invoice_aging": invoice_listing(aged_df),
        "customer_summary": customer_summary(roll),
        "exceptions": exc,
        "summary": executive_summary(roll, exc, cfg),
        "severity": severity_counts(exc),
    }


# Table-level entry points: (spark, folder holding the export tables).

def _load(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def _aged(spark: SparkSession, folder: str, cfg: AgingConfig = AgingConfig()) -> DataFrame:
    return prepared(_load(spark, folder), cfg)


def parse_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    df = add_dates(conform(_load(spark, folder)), {"invoice_dt": "invoice_date", "due_dt": "due_date"})
    return df.select("row_id", "invoice_dt", "due_dt")


def parse_amounts_job(spark: SparkSession, folder: str) -> DataFrame:
    return conform(_load(spark, folder)).select("row_id", parse_amount("balance").alias("balance"))


def normalize_job(spark: SparkSession, folder: str) -> DataFrame:
    return normalize(_load(spark, folder))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality(normalize(_load(spark, folder)))


def open_items_job(spark: SparkSession, folder: str) -> DataFrame:
    return open_items(normalize(_load(spark, folder)))


def days_past_due_job(spark: SparkSession, folder: str) -> DataFrame:
    return _aged(spark, folder).select("row_id", "days_past_due", "is_overdue")


def buckets_job(spark: SparkSession, folder: str) -> DataFrame:
    return _aged(spark, folder).select("row_id", "days_past_due", "aging_bucket")


def _rule_job(spark: SparkSession, folder: str, label: str) -> DataFrame:
    return invoice_findings(_aged(spark, folder), only=[label]).select(
        "row_id", "customer", "balance", "days_past_due", "finding_type", "risk_rating"
    )


def missing_due_date_job(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_job(spark, folder, MISSING_DUE)


def credit_balance_job(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_job(spark, folder, CREDIT)


def severely_aged_job(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_job(spark, folder, SEVERELY_AGED)


def significantly_overdue_job(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_job(spark, folder, SIGNIFICANTLY_OVERDUE)


def customer_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    return rollup(_aged(spark, folder)).select(
        "customer", "invoice_count", "total_balance", "overdue_balance", "max_days_past_due"
    )


def bucket_pivot_job(spark: SparkSession, folder: str) -> DataFrame:
    return rollup(_aged(spark, folder)).select("customer", *BUCKET_COLUMNS.values())


def customer_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    roll = rollup(_aged(spark, folder)).select("customer", "overdue_balance", "total_balance")
    return global_rank(roll, rank_order())


def concentration_job(spark: SparkSession, folder: str) -> DataFrame:
    return concentration(kept_rollup(_aged(spark, folder)))


def exceptions_job(spark: SparkSession, folder: str) -> DataFrame:
    aged_df = _aged(spark, folder)
    return exceptions(aged_df, kept_rollup(aged_df))


def bucket_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return bucket_totals(_aged(spark, folder))


def summary_job(spark: SparkSession, folder: str) -> DataFrame:
    aged_df = _aged(spark, folder)
    roll = kept_rollup(aged_df)
    return executive_summary(roll, exceptions(aged_df, roll))


def top_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_customers(rollup(_aged(spark, folder)), AgingConfig().top)


def invoice_listing_job(spark: SparkSession, folder: str) -> DataFrame:
    return invoice_listing(_aged(spark, folder))


def customer_listing_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_summary(rollup(_aged(spark, folder)))


def duplicate_invoices_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_invoices(normalize(_load(spark, folder)))


# DuckDB statements of what the queries return, written independently of the
# Spark code above and used as checks in the tests.

def _sql_base() -> str:
    from controlscope.plans import sql_parts as q
    statuses = ", ".join(f"'{s}'" for s in OPEN_STATUSES)
    return f"""
WITH n AS (
  SELECT row_id,
    coalesce({q.strip('customer')}, '{UNKNOWN_CUSTOMER}') AS customer,
    coalesce({q.strip('invoice_number')}, '{UNKNOWN_INVOICE}') AS invoice_number,
    {q.date('invoice_date')} AS invoice_date,
    {q.date('due_date')} AS due_date,
    {q.amount('amount')} AS balance,
    {q.norm('status')} AS status
  FROM ar_invoices),
o AS (SELECT * FROM n WHERE status IN ({statuses}) AND balance <> 0),
b AS (
  SELECT *, CAST(date_diff('day', due_date, {q.AS_OF_DATE}) AS INTEGER) AS dpd FROM o),
a AS (
  SELECT *, coalesce(dpd > 0, false) AS is_overdue,
    CASE WHEN dpd IS NULL THEN 'Unknown' WHEN dpd <= 0 THEN 'Current' WHEN dpd <= 30 THEN '1-30'
      WHEN dpd <= 60 THEN '31-60' WHEN dpd <= 90 THEN '61-90' WHEN dpd <= 120 THEN '91-120'
      ELSE '120+' END AS aging_bucket
  FROM b),
r AS (
  SELECT customer, count(*) AS invoice_count,
    CAST(sum(balance) AS DECIMAL(18,2)) AS total_balance,
    CAST(sum(CASE WHEN is_overdue AND balance > 0 THEN balance ELSE 0 END) AS DECIMAL(18,2)) AS overdue_balance,
    max(dpd) AS max_days_past_due,
    CAST(sum(CASE WHEN balance > 0 THEN balance ELSE 0 END) AS DECIMAL(18,2)) AS positive_balance,
    {", ".join(f"CAST(sum(CASE WHEN aging_bucket = '{lab}' THEN balance ELSE 0 END) AS DECIMAL(18,2)) AS {col}" for lab, col in BUCKET_COLUMNS.items())}
  FROM a GROUP BY customer),
k AS (
  SELECT row_number() OVER (ORDER BY overdue_balance DESC, total_balance DESC, customer ASC) AS rank, *
  FROM r),
e AS (SELECT sum(positive_balance) AS exposure FROM r),
conc AS (
  SELECT customer, overdue_balance, CAST(exposure AS DECIMAL(18,2)) AS exposure,
    CAST(overdue_balance AS DOUBLE) * 100.0 / CAST(exposure AS DOUBLE) AS pct, max_days_past_due,
    '{CONCENTRATION}' AS finding_type,
    CASE WHEN overdue_balance * 100 >= exposure * 35 THEN 'Critical' ELSE 'High' END AS risk_rating
  FROM r, e WHERE exposure > 0 AND overdue_balance > 0 AND overdue_balance * 100 >= exposure * 20),
inv AS (
  SELECT row_id, customer, balance, dpd AS days_past_due, '{MISSING_DUE}' AS finding_type, 'High' AS risk_rating
    FROM a WHERE due_date IS NULL
  UNION ALL SELECT row_id, customer, balance, dpd, '{CREDIT}', 'Medium' FROM a WHERE balance < 0
  UNION ALL SELECT row_id, customer, balance, dpd, '{SEVERELY_AGED}', 'Critical' FROM a WHERE dpd > 120 AND balance > 0
  UNION ALL SELECT row_id, customer, balance, dpd, '{SIGNIFICANTLY_OVERDUE}', 'High'
    FROM a WHERE dpd > 90 AND dpd <= 120 AND balance > 0)
"""


def _sql_rule(label: str) -> str:
    return _sql_base() + f"SELECT * FROM inv WHERE finding_type = '{label}'"


_LISTING_COLS = ("rank, customer, invoice_count, total_balance, overdue_balance, max_days_past_due, "
                 + ", ".join(BUCKET_COLUMNS.values()))

PARSE_DATES_SQL = _sql_base() + "SELECT row_id, invoice_date AS invoice_dt, due_date AS due_dt FROM n"
PARSE_AMOUNTS_SQL = _sql_base() + "SELECT row_id, balance FROM n"
NORMALIZE_SQL = _sql_base() + "SELECT * FROM n"
QUALITY_SQL = _sql_base() + """SELECT 'due_date' AS column_name, 'missing_or_bad' AS issue,
  count(*) FILTER (WHERE due_date IS NULL) AS n FROM n
UNION ALL SELECT 'balance', 'zero_or_bad', count(*) FILTER (WHERE balance = 0) FROM n"""
OPEN_ITEMS_SQL = _sql_base() + "SELECT * FROM o"
DAYS_PAST_DUE_SQL = _sql_base() + "SELECT row_id, dpd AS days_past_due, is_overdue FROM a"
BUCKETS_SQL = _sql_base() + "SELECT row_id, dpd AS days_past_due, aging_bucket FROM a"
MISSING_DUE_DATE_SQL = _sql_rule(MISSING_DUE)
CREDIT_BALANCE_SQL = _sql_rule(CREDIT)
SEVERELY_AGED_SQL = _sql_rule(SEVERELY_AGED)
SIGNIFICANTLY_OVERDUE_SQL = _sql_rule(SIGNIFICANTLY_OVERDUE)
CUSTOMER_ROLLUP_SQL = _sql_base() + """SELECT customer, invoice_count, total_balance, overdue_balance,
  max_days_past_due FROM r"""
BUCKET_PIVOT_SQL = _sql_base() + "SELECT customer, " + ", ".join(BUCKET_COLUMNS.values()) + " FROM r"
CUSTOMER_RANK_SQL = _sql_base() + "SELECT rank, customer, overdue_balance, total_balance FROM k"
CONCENTRATION_SQL = _sql_base() + "SELECT * FROM conc"
BUCKET_TOTALS_SQL = _sql_base() + """SELECT l.aging_bucket, count(a.row_id) AS invoice_count,
  CAST(coalesce(sum(a.balance), 0) AS DECIMAL(18,2)) AS net_balance
FROM (VALUES ('Current'), ('1-30'), ('31-60'), ('61-90'), ('91-120'), ('120+'), ('Unknown')) l(aging_bucket)
LEFT JOIN a ON a.aging_bucket = l.aging_bucket GROUP BY l.aging_bucket"""
SUMMARY_SQL = _sql_base() + """SELECT DATE '2026-06-30' AS as_of_date,
  (SELECT count(*) FROM a) AS open_invoices,
  (SELECT count(DISTINCT customer) FROM a) AS customers,
  (SELECT CAST(coalesce(sum(balance), 0) AS DECIMAL(18,2)) FROM a) AS total_open_balance,
  (SELECT CAST(coalesce(sum(balance) FILTER (WHERE balance > 0), 0) AS DECIMAL(18,2)) FROM a) AS positive_exposure,
  (SELECT CAST(coalesce(sum(balance) FILTER (WHERE balance > 0 AND is_overdue), 0) AS DECIMAL(18,2)) FROM a)
    AS overdue_positive_balance,
  (SELECT count(*) FROM inv WHERE risk_rating IN ('High', 'Critical'))
    + (SELECT count(*) FROM conc) AS high_critical_findings,
  coalesce((SELECT customer FROM k WHERE rank = 1), '') AS top_customer"""
TOP_CUSTOMERS_SQL = _sql_base() + """SELECT rank, customer, overdue_balance, total_balance FROM k
WHERE rank <= 10"""
CUSTOMER_LISTING_SQL = _sql_base() + f"SELECT {_LISTING_COLS} FROM k"
INVOICE_LISTING_SQL = _sql_base() + """SELECT row_id, customer, invoice_number,
  coalesce(strftime(invoice_date, '%Y-%m-%d'), '') AS invoice_date,
  coalesce(strftime(due_date, '%Y-%m-%d'), '') AS due_date, balance, status,
  dpd AS days_past_due, aging_bucket FROM a"""
DUPLICATE_INVOICES_SQL = _sql_base() + """, c AS (
  SELECT *, lower(invoice_number) AS inv_no, row_id IN (SELECT row_id FROM o) AS is_open,
    min(row_id) OVER (PARTITION BY customer, lower(invoice_number)) AS first_id
  FROM n WHERE invoice_number NOT IN ('', 'Unknown Invoice'))
SELECT customer, inv_no AS invoice_number, first_id AS original_row_id, count(*) AS copies,
  count(*) FILTER (WHERE is_open AND row_id <> first_id) AS open_repeats,
  CAST(sum(balance) FILTER (WHERE is_open AND row_id <> first_id) AS DECIMAL(18,2)) AS overstated_balance
FROM c GROUP BY ALL HAVING count(*) FILTER (WHERE is_open AND row_id <> first_id) > 0"""
