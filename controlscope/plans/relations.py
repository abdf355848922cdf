"""Findings that only show when rows are seen together: duties that one user
combines, people who approve each other's changes, and customers recorded under
several names."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from controlscope.functions.text import norm
from controlscope.operators.components import connected_components
from controlscope.plans import access, changes, receivables, sql_parts
from controlscope.session import checkpoint_root, new_output_folder
from controlscope.sources.tables import read_table

CHANGE, APPROVE = "change", "approve"
NOBODY = ("", "n/a")
FINANCIAL_SYSTEMS = ("erp", "financial system", "payroll", "hr system", "active directory")


@dataclass(frozen=True)
class DutyRule:
    """Two duties, each on a system, that no user may combine."""

    name: str
    first: tuple[str, str]  # duty and system
    second: tuple[str, str]


DUTY_RULES = (
    *[DutyRule(f"{system}: change and approve", (CHANGE, system), (APPROVE, system)) for system in FINANCIAL_SYSTEMS],
    DutyRule("hire and pay", (CHANGE, "hr system"), (CHANGE, "payroll")),
)


def duty_conflicts(grants: DataFrame, rules: Sequence[DutyRule] = DUTY_RULES) -> DataFrame:
    """Users who combine duties that a rule keeps apart: user_id, rule, and how
    many rows give each duty. One aggregate counts all duties of a user, so a
    shared account costs a row per task, not one per pair of its grants."""
    level = norm("access_level")
    gives = {CHANGE: level.contains("admin") | level.contains("read/write"), APPROVE: level == "approver"}
    duties = sorted({duty for rule in rules for duty in (rule.first, rule.second)})
    place = {duty: f"_n{i}" for i, duty in enumerate(duties)}
    rows = grants.select(norm("user_id").alias("user_id"), norm("system").alias("_system"), *[gives[d].alias(f"_{d}") for d in gives]).where("user_id <> ''")
    counts = rows.groupBy("user_id").agg(*[F.count_if(F.col(f"_{duty}") & (F.col("_system") == norm(F.lit(system)))).alias(place[duty, system]) for duty, system in duties])
    broken = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.col(place[r.first]).alias("first_grants"), F.col(place[r.second]).alias("second_grants")) for r in rules])
    return counts.select("user_id", F.inline(broken)).where("first_grants > 0 and second_grants > 0")


def main_approvers(log: DataFrame) -> DataFrame:
    """Who else approves most of the changes that a person requests: person,
    main_approver, approved, requested. Ties go to the first name."""
    pairs = log.select(norm("requested_by").alias("person"), norm("approved_by").alias("_by")).where(~F.col("person").isin(*NOBODY)).groupBy("person", "_by").agg(F.count("*").alias("_n"))
    other = ~F.col("_by").isin(*NOBODY) & (F.col("_by") != F.col("person"))
    best = F.min(F.when(other, F.struct((-F.col("_n")).alias("less"), F.col("_by").alias("by"))))
    return pairs.groupBy("person").agg(best.alias("_best"), F.sum("_n").alias("requested")).where("_best is not null").select(
        "person", F.col("_best.by").alias("main_approver"), (-F.col("_best.less")).alias("approved"), "requested"
    )


def approval_rings(log: DataFrame) -> DataFrame:
    """Closed circles in which each person's main approver is the next one.

    Everybody has at most one main approver. Following approvers 1, 2, 4 ... steps
    at once, only people in rings are still reached once the steps exceed the
    longest way into a ring; the first name met on the way is then the ring's."""
    spark, folder = log.sparkSession, new_output_folder(log.sparkSession, "approval-rings")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    approvers = kept(main_approvers(log), "approvers")
    steps, size, number = kept(approvers.select("person", F.col("main_approver").alias("to"), F.least("person", "main_approver").alias("ring")), "0"), -1, 0
    while True:
        number += 1
        onward = steps.select(F.col("person").alias("to"), F.col("to").alias("_to"), F.col("ring").alias("_ring"))
        joined = steps.join(onward, "to").select("person", F.col("_to").alias("to"), F.least("ring", "_ring").alias("ring"), (F.col("_ring") < F.col("ring")).alias("_changed"))
        steps = kept(joined, str(number))
        reached, changed = steps.agg(F.count_distinct("to"), F.count_if("_changed")).first()
        steps = steps.drop("_changed")
        if reached == size and not changed:
            break
        size = reached
    members = steps.join(steps.select(F.col("to").alias("person")).distinct(), "person", "left_semi").select("person", "ring")
    sizes = members.groupBy("ring").agg(F.count("*").alias("ring_size"))
    return members.join(sizes, "ring").join(approvers, "person").select("ring", "ring_size", "person", "main_approver", "approved", "requested")


def _without_one(letters: Column) -> Column:
    """A text with each of its characters left out in turn: (at, rest)."""
    return F.transform(F.sequence(F.lit(1), F.char_length(letters)), lambda i: F.struct(i.alias("at"), F.concat(F.substring(letters, F.lit(1), i - 1), F.substring(letters, i + 1, F.char_length(letters))).alias("rest")))


def name_links(names: DataFrame, least_letters: int = 8) -> DataFrame:
    """Links (a, b) that join all names of one customer.

    Names are alike if their digits are equal and their letters are equal or,
    from ``least_letters`` on, differ by one. Names that differ in the same
    place are equal without it, and a letter too many leaves the other name; so
    every name is linked with the first of those it equals, and never with all."""
    letters = F.lower(F.regexp_replace("customer", r"[^\p{L}]", ""))
    known = names.select("customer", letters.alias("letters"), F.regexp_replace("customer", "[^0-9]", "").alias("digits")).where("letters <> '' and letters <> 'unknowncustomer'")
    forms = known.groupBy("digits", "letters").agg(F.min("customer").alias("first"))
    equal = known.join(forms, ["digits", "letters"]).select(F.col("customer").alias("a"), F.col("first").alias("b"))
    cut = forms.where(F.char_length("letters") >= least_letters).select("digits", "first", F.inline(_without_one(F.col("letters"))))
    replaced = cut.groupBy("digits", "at", "rest").agg(F.min("first").alias("_least"))
    replaced = cut.join(replaced, ["digits", "at", "rest"]).select(F.col("first").alias("a"), F.col("_least").alias("b"))
    shorter = forms.where(F.char_length("letters") >= least_letters).select("digits", F.col("letters").alias("rest"), F.col("first").alias("b"))
    added = cut.join(shorter, ["digits", "rest"]).select(F.col("first").alias("a"), "b")
    return equal.unionByName(replaced).unionByName(added).where("a <> b").distinct()


def customer_identities(roll: DataFrame, cfg: receivables.AgingConfig = receivables.AgingConfig()) -> DataFrame:
    """Customers recorded under several names, with the overdue balance of each
    name and of all together, and whether that is a concentration. ``roll`` is
    the customer roll-up, stored."""
    same = connected_components(name_links(roll)).select(F.col("node").alias("customer"), F.col("component").alias("identity"))
    named = roll.select("customer", "overdue_balance").join(same, "customer")
    totals = named.groupBy("identity").agg(F.sum("overdue_balance").cast(receivables.MONEY).alias("identity_overdue"))
    exposure = F.broadcast(roll.agg(F.coalesce(F.sum("positive_balance"), F.lit(0)).alias("_exposure")))
    share = F.col("identity_overdue") * 100 >= F.col("_exposure") * F.lit(cfg.threshold_pct).cast("decimal(10,4)")
    return named.join(totals, "identity").crossJoin(exposure).select("identity", "customer", "overdue_balance", "identity_overdue", ((F.col("identity_overdue") > 0) & share).alias("concentrated"))


# Table-level entry points: (spark, folder holding the export tables).

def duty_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    return duty_conflicts(read_table(spark, folder, access.TABLE))


def approval_rings_job(spark: SparkSession, folder: str) -> DataFrame:
    return approval_rings(read_table(spark, folder, changes.TABLE))


def customer_identities_job(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    return customer_identities(receivables.kept_rollup(receivables.prepared(read_table(spark, folder, receivables.TABLE))))


# DuckDB statement of what the query returns, used as a check in the tests.
DUTY_CONFLICTS_SQL = f"""WITH g AS (
  SELECT {sql_parts.norm('user_id')} AS user_id, {sql_parts.norm('system')} AS system, {sql_parts.norm('access_level')} AS level FROM access_grants),
d AS (
  SELECT user_id, system, count(*) FILTER (WHERE level LIKE '%admin%' OR level LIKE '%read/write%') AS changes, count(*) FILTER (WHERE level = 'approver') AS approves
  FROM g WHERE user_id <> '' GROUP BY ALL)
SELECT user_id, system || ': change and approve' AS rule, changes AS first_grants, approves AS second_grants
FROM d WHERE system IN ('erp', 'financial system', 'payroll', 'hr system', 'active directory') AND changes > 0 AND approves > 0
UNION ALL SELECT a.user_id, 'hire and pay', a.changes, b.changes
FROM d a JOIN d b ON a.user_id = b.user_id AND a.system = 'hr system' AND b.system = 'payroll' AND a.changes > 0 AND b.changes > 0"""
