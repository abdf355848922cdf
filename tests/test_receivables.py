from decimal import Decimal

from pyspark.sql import functions as F

from controlscope.plans import receivables as R
from helpers import AR_COLS, table


def _aged(spark, rows, as_of=None):
    df = table(spark, AR_COLS, rows, dict(customer="Acme", status="Open", due_date="2026-01-01",
                                          amount="100.00", invoice_number="INV-1"))
    cfg = R.AgingConfig(as_of=as_of) if as_of else R.AgingConfig()
    return R.prepared(df, cfg), cfg


def test_credit_offsets_net_but_not_overdue_exposure(spark):
    import datetime as dt
    aged, cfg = _aged(spark, [dict(amount="100", due_date="2026-02-01"),
                              dict(amount="-90", due_date="2026-02-01")], dt.date(2026, 6, 30))
    roll = R.rollup(aged).first()
    assert roll.overdue_balance == Decimal("100.00")
    assert roll.total_balance == Decimal("10.00")
    conc = R.concentration(R.rollup(aged), cfg).first()
    assert conc.pct == 100.0 and conc.risk_rating == "Critical"


def test_open_item_filter(spark):
    rows = [dict(status=None), dict(status=" PENDING "), dict(status="Disputed"), dict(status="Paid"),
            dict(status="open", amount="0"), dict(status="Active", amount="(5.00)")]
    aged, _ = _aged(spark, rows)
    assert sorted(r.row_id for r in aged.collect()) == [1, 2, 6]


def test_bucket_boundaries_and_rules(spark):
    # days past due at 2026-06-30: 0, 1, 30, 31, 90, 91, 120, 121, undated
    dues = ["2026-06-30", "2026-06-29", "2026-05-31", "2026-05-30", "2026-04-01", "2026-03-31",
            "2026-03-02", "2026-03-01", "tbd"]
    aged, _ = _aged(spark, [dict(due_date=d) for d in dues])
    got = [(r.days_past_due, r.aging_bucket) for r in aged.orderBy("row_id").collect()]
    assert got == [(0, "Current"), (1, "1-30"), (30, "1-30"), (31, "31-60"), (90, "61-90"),
                   (91, "91-120"), (120, "91-120"), (121, "120+"), (None, "Unknown")]
    found = {(r.row_id, r.finding_type) for r in R.invoice_findings(aged).collect()}
    assert found == {(6, R.SIGNIFICANTLY_OVERDUE), (7, R.SIGNIFICANTLY_OVERDUE),
                     (8, R.SEVERELY_AGED), (9, R.MISSING_DUE)}


def test_concentration_thresholds(spark):
    def rated(overdue_share: str):
        # customer A holds the overdue share; B holds the rest, current
        rest = Decimal("100.00") - Decimal(overdue_share)
        aged, cfg = _aged(spark, [dict(customer="A", amount=overdue_share, due_date="2026-01-01"),
                                  dict(customer="B", amount=str(rest), due_date="2026-12-31")])
        return [(r.customer, r.risk_rating) for r in R.concentration(R.rollup(aged), cfg).collect()]

    assert rated("19.99") == []
    assert rated("20.00") == [("A", "High")]
    assert rated("35.00") == [("A", "Critical")]


def test_credits_only_give_no_concentration(spark):
    aged, cfg = _aged(spark, [dict(amount="-10"), dict(amount="(20)")])
    assert R.concentration(R.rollup(aged), cfg).count() == 0


def test_bucket_totals_cover_all_buckets(spark):
    aged, _ = _aged(spark, [dict(amount="5", due_date="2026-06-30")])
    rows = {r.aging_bucket: (r.invoice_count, r.net_balance) for r in R.bucket_totals(aged).collect()}
    assert len(rows) == 7 and rows["Current"] == (1, Decimal("5.00"))
    assert rows["120+"] == (0, Decimal("0.00"))


def test_alias_headers_resolve_in_priority_order():
    cols = ["Client", " Customer Name ", "Invoice #", "Due", "Open Amount", "Payment Status"]
    got = R.resolve_columns(cols)
    assert got["customer"] == " Customer Name " and got["invoice_date"] is None
    assert R.missing_fields(R.resolve_columns(["Client", "Due"])) == ["invoice_number", "balance", "status"]


def test_rank_is_dense_one_to_n_and_bucket_sums_match(spark, sf01):
    df = spark.read.parquet(f"{sf01}/ar_invoices.parquet")
    summary = R.customer_summary(R.rollup(R.prepared(df)))
    ranks = [r["rank"] for r in summary.select("rank").collect()]
    assert sorted(ranks) == list(range(1, len(ranks) + 1))
    bad = summary.where(
        F.col("current") + F.col("d1_30") + F.col("d31_60") + F.col("d61_90") + F.col("d91_120")
        + F.col("d120_plus") + F.col("unknown") != F.col("total_balance")
    ).count()
    assert bad == 0
    top = R.top_customers(R.rollup(R.prepared(df)), 10).orderBy("rank").collect()
    head = summary.where("rank <= 10").orderBy("rank").collect()
    assert [r.customer for r in top] == [r.customer for r in head]
