import datetime as dt

from pyspark.sql import functions as F

from controlscope.plans import risks as K
from helpers import RISK_COLS, RISK_DEFAULTS, table


def _scored(spark, rows):
    return K.score(table(spark, RISK_COLS, rows, RISK_DEFAULTS))


def test_residual_rounding_and_rating(spark):
    rows = [dict(row_id=1, likelihood="3", impact="3", control_effectiveness="low"),
            dict(row_id=2, likelihood="1", impact="5", control_effectiveness=" HIGH"),
            dict(row_id=3, likelihood="3", impact="3", control_effectiveness="medium"),
            dict(row_id=4, likelihood="5", impact="5", control_effectiveness="full"),
            dict(row_id=5, likelihood="4.0", impact="5", control_effectiveness="partial")]
    got = [(r.residual_score, r.residual_rating, r.risk_reduction_pct)
           for r in _scored(spark, rows).orderBy("row_id").collect()]
    assert got == [(6.8, "Medium", 25), (1.2, "Low", 75), (4.5, "Unknown", 50),
                   (0.0, "Unknown", 100), (20.0, "Critical", 0)]


def test_all_integer_combinations_round_half_even(spark):
    rows = []
    levels = ["none", "low", "medium", "high", "full"]
    i = 0
    for lik in range(1, 6):
        for imp in range(1, 6):
            for lev in levels:
                i += 1
                rows.append(dict(row_id=i, likelihood=str(lik), impact=str(imp), control_effectiveness=lev))
    got = {r.row_id: r.residual_score for r in _scored(spark, rows).collect()}
    factors = {"none": 0.0, "low": 0.25, "medium": 0.5, "high": 0.75, "full": 1.0}
    for r in rows:
        expected = round(int(r["likelihood"]) * int(r["impact"]) * (1 - factors[r["control_effectiveness"]]), 1)
        assert got[r["row_id"]] == expected


def test_validity_and_labels(spark):
    rows = [dict(row_id=1, likelihood="2.5"), dict(row_id=2, likelihood="0"),
            dict(row_id=3, likelihood="often"), dict(row_id=4, likelihood=" 3 "),
            dict(row_id=5, impact="6")]
    out = _scored(spark, rows).orderBy("row_id").collect()
    assert [r.row_id for r in out] == [1, 4]
    assert out[0].likelihood_label is None and out[1].likelihood_label == "Possible"


def test_overdue_grades_and_stale(spark):
    # days late at 2026-06-30: 0, 1, 30, 31, 90, 91
    dues = ["2026-06-30", "2026-06-29", "2026-05-31", "2026-05-30", "2026-04-01", "2026-03-31"]
    rows = [dict(row_id=i + 1, risk_id=f"R-{i}", mitigation_due_date=d) for i, d in enumerate(dues)]
    rows.append(dict(row_id=7, risk_id="R-7", mitigation_due_date="2026-01-01", status="Closed"))
    exc = K.exceptions(_scored(spark, rows)).collect()
    got = sorted((r.row_id, r.exception_type, r.severity) for r in exc)
    assert got == [
        (2, K.OVERDUE, "Medium"), (3, K.OVERDUE, "Medium"), (4, K.OVERDUE, "High"),
        (5, K.OVERDUE, "High"), (6, K.OVERDUE, "Critical"), (6, K.STALE, "Critical"),
    ]


def test_days_late_floor_for_future_times(spark):
    rows = [dict(row_id=1, mitigation_due_date="2026-06-30 12:00:00"),
            dict(row_id=2, mitigation_due_date="2026-06-29 12:00:00"),
            dict(row_id=3, mitigation_due_date=None)]
    got = [(r.days_late, r.is_overdue) for r in _scored(spark, rows).orderBy("row_id").collect()]
    assert got == [(-1, False), (0, False), (0, False)]


def test_control_rules(spark):
    rows = [dict(row_id=1, owner=" "), dict(row_id=2, control_description="\t"),
            dict(row_id=3, control_effectiveness=None), dict(row_id=4, control_effectiveness="None"),
            dict(row_id=5, likelihood="5", impact="5", control_effectiveness="low"),
            dict(row_id=6, control_effectiveness="effective")]
    got = sorted((r.row_id, r.exception_type) for r in K.exceptions(_scored(spark, rows)).collect())
    assert got == [(1, K.NO_OWNER), (2, K.NO_CONTROLS), (3, K.NO_CONTROLS), (4, K.NO_CONTROLS),
                   (5, K.WEAK_CONTROLS)]


def test_heat_map_single_risk(spark):
    scored = _scored(spark, [dict(risk_id="R-45", likelihood="4", impact="5")])
    cells = {(r.likelihood, r.impact): r for r in K.heat_map(scored).collect()}
    assert len(cells) == 25
    assert cells[(4, 5)].inherent_score == 20 and cells[(4, 5)].risk_ids == ["R-45"]
    assert sum(1 for c in cells.values() if c.risk_count == 0 and c.risk_ids == []) == 24


def test_heat_map_orders_ids_by_rank(spark):
    rows = [dict(row_id=1, risk_id="R-b", likelihood="2.5", impact="2", control_effectiveness="low"),
            dict(row_id=2, risk_id="R-a", likelihood="2", impact="2", control_effectiveness="low"),
            dict(row_id=3, risk_id="R-c", likelihood="2", impact="2", control_effectiveness="none"),
            dict(row_id=4, risk_id=None, likelihood="2", impact="2", control_effectiveness="low")]
    scored = _scored(spark, rows)
    cell = [r for r in K.heat_map(scored).collect() if (r.likelihood, r.impact) == (2, 2)][0]
    register = K.register(scored).orderBy("rank").collect()
    assert cell.risk_ids == [r.risk_id or "" for r in register]
    assert cell.risk_ids == ["R-c", "R-b", "", "R-a"]


def test_summary_and_quality(spark, sf01):
    df = spark.read.parquet(f"{sf01}/risk_register.parquet")
    scored = K.score(df)
    exc = K.exceptions(scored)
    s = K.executive_summary(scored, exc).first()
    assert s.total_risks == scored.count()
    assert (s.residual_critical + s.residual_high + s.residual_medium + s.residual_low
            + s.residual_unknown) == s.total_risks
    assert s.overdue_mitigations >= s.overdue_risks
    q = {(r.column_name, r.issue): r.n for r in K.quality(df).collect()}
    assert q[("row", "skipped")] == df.count() - s.total_risks
    matrix = K.heat_matrix(K.heat_counts(scored)).collect()
    assert [r.likelihood for r in matrix] == [5, 4, 3, 2, 1]
    assert sum(r[f"count_{k}"] for r in matrix for k in range(1, 6)) == s.total_risks
    assert s.report_date == dt.date(2026, 6, 30)
    assert scored.where(F.col("residual_score") > F.col("inherent_score")).count() == 0
