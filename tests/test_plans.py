"""Checks on physical plans: row rules stay narrow and JVM-side, ranks never
use a single-partition window, and filters reach the Parquet scan."""

from pyspark.sql import functions as F

from controlscope.operators import global_rank
from controlscope.plans import access, changes, receivables, risks


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_rules_have_no_shuffle_and_no_python(spark, sf01):
    grants = spark.read.parquet(f"{sf01}/access_grants.parquet")
    log = spark.read.parquet(f"{sf01}/change_log.parquet")
    register = spark.read.parquet(f"{sf01}/risk_register.parquet")
    plans = [
        _plan(access.row_findings(access.classify(grants))),
        _plan(changes.exceptions(changes.prepare(log))),
        _plan(risks.exceptions(risks.score(register))),
    ]
    for p in plans:
        assert "Exchange" not in p
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
        assert "Generate" in p


def test_rank_does_not_use_a_single_partition_window(spark, sf01):
    df = spark.read.parquet(f"{sf01}/ar_invoices.parquet")
    roll = receivables.rollup(receivables.prepared(df))
    ranked = global_rank(roll, receivables.rank_order())
    lines = _plan(ranked).splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    # The only single-partition step is the running total over the
    # per-partition row counts (one row per partition), never the rows.
    assert singles
    for i in singles:
        assert "HashAggregate(keys=[_rank_part" in lines[i + 1]


def test_filters_and_columns_reach_the_scan(spark, sf01):
    df = spark.read.parquet(f"{sf01}/change_log.parquet")
    q = df.where(F.col("status") == "Completed").select("row_id")
    text = q._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Completed)]" in text
    assert "ReadSchema: struct<row_id:bigint,status:string>" in text


def test_heat_members_agree_with_heat_map(spark, sf01):
    scored = risks.score(spark.read.parquet(f"{sf01}/risk_register.parquet"))
    members = risks.heat_members(risks.register(scored))
    cells = {(r.likelihood, r.impact): r.risk_ids for r in risks.heat_map(scored).collect()}
    grouped = {}
    for r in members.orderBy("register_rank").collect():
        grouped.setdefault((r.likelihood, r.impact), []).append(r.risk_id)
    assert all(cells[k] == v for k, v in grouped.items())
    assert sum(len(v) for v in cells.values()) == members.count()
