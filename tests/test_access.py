from pyspark.sql import functions as F

from controlscope.plans import access
from helpers import ACCESS_COLS, ACCESS_DEFAULTS, table


def _findings(spark, rows, cfg=access.AccessConfig()):
    df = table(spark, ACCESS_COLS, rows, ACCESS_DEFAULTS)
    return access.findings(df, cfg)


def test_unparseable_login_is_dormant_with_blank_date(spark):
    out = _findings(spark, [dict(last_login="not-a-date")]).collect()
    assert [(r.finding_type, r.risk_rating, r.last_login, r.days_since_login) for r in out] == [
        ("Dormant Account", "High", "", 9999)
    ]


def test_dormancy_threshold_and_future_login(spark):
    rows = [
        dict(row_id=1, user_id="E1", last_login="2026-04-01"),  # 90 days before the as-of date
        dict(row_id=2, user_id="E2", last_login="2026-03-31"),  # 91 days
        dict(row_id=3, user_id="E3", last_login="2026-07-01"),  # tomorrow
        dict(row_id=4, user_id="E4", last_login="2025-12-12", status=" TERMINATED"),  # 200 days
    ]
    df = table(spark, ACCESS_COLS, rows, ACCESS_DEFAULTS)
    ages = {r.row_id: r.days_since_login for r in access.classify(df).collect()}
    assert ages == {1: 90, 2: 91, 3: 0, 4: 200}
    got = sorted((r.row_id, r.finding_type) for r in access.findings(df).collect())
    assert got == [(2, "Dormant Account"), (4, "Terminated User — Active Access")]


def test_mfa_rules_by_role_and_exact_system(spark):
    rows = [
        dict(row_id=1, user_id="E1", mfa_enabled=None, system="ERP"),
        dict(row_id=2, user_id="E2", mfa_enabled=None, system="erp"),
        dict(row_id=3, user_id="E3", mfa_enabled=" no", role="DBA", system="CRM"),
        dict(row_id=4, user_id="E4", mfa_enabled="0", role="Product Owner", system="CRM"),
    ]
    got = sorted((r.row_id, r.finding_type, r.risk_rating) for r in _findings(spark, rows).collect())
    assert got == [
        (1, "MFA Not Enabled — Privileged/Sensitive System", "High"),
        (2, "MFA Not Enabled", "Medium"),
        (3, "MFA Not Enabled — Privileged/Sensitive System", "Critical"),
        (4, "MFA Not Enabled — Privileged/Sensitive System", "Critical"),
    ]


def test_excess_privilege_and_contractor(spark):
    rows = [
        dict(row_id=1, user_id="E1", access_level="Domain Admin", department="Sales"),
        dict(row_id=2, user_id="E2", access_level="Admin", department=" Security "),
        dict(row_id=3, user_id="E3", access_level="Admin", department="Sales", role="SysAdmin"),
        dict(row_id=4, user_id="E4", access_level="Read/Write", department="contractor"),
    ]
    got = sorted((r.row_id, r.finding_type) for r in _findings(spark, rows).collect())
    assert got == [(1, "Excessive Privilege — Non-IT Admin Access"),
                   (4, "Contractor — Elevated Access")]


def test_duplicates_take_lowest_row_and_null_keys_group(spark):
    rows = [
        dict(row_id=7, user_id="E9", system="CRM", name="Third"),
        dict(row_id=3, user_id="E9", system="CRM", name="First"),
        dict(row_id=5, user_id="E9", system="CRM", name="Second"),
        dict(row_id=8, user_id=" E9", system="CRM"),
        dict(row_id=10, user_id=None, system="CRM", name="N1"),
        dict(row_id=11, user_id=None, system="CRM", name="N2"),
    ]
    df = table(spark, ACCESS_COLS, rows, ACCESS_DEFAULTS)
    dups = access.duplicate_findings(df).collect()
    got = sorted((r.row_id, r.user_id, r.name, r.access_level) for r in dups)
    assert got == [(3, "E9", "First", "Multiple"), (10, None, "N1", "Multiple")]


def test_summary_zero_fills_and_totals(spark):
    rows = [dict(row_id=1, user_id="E1", status="Terminated"),
            dict(row_id=2, user_id="E2", status="terminated", mfa_enabled="No")]
    found = _findings(spark, rows)
    summary = {r.finding_type: (r.critical, r.high, r.medium, r.low, r.total)
               for r in access.summary(found).collect()}
    assert summary["Terminated User — Active Access"] == (2, 0, 0, 0, 2)
    assert summary["MFA Not Enabled — Privileged/Sensitive System"] == (0, 1, 0, 0, 1)


def test_empty_findings_keep_their_schema(spark):
    found = _findings(spark, [dict()])
    assert found.count() == 0
    assert found.columns == list(access.FINDING_COLUMNS)


def test_review_requires_every_column(spark):
    df = table(spark, ACCESS_COLS, [dict()], ACCESS_DEFAULTS).drop("email", "status")
    try:
        access.review(df)
    except ValueError as e:
        assert "email" in str(e) and "status" in str(e)
    else:
        raise AssertionError("missing columns were not reported")


def test_kpis_count_exact_distinct_values(spark, sf01):
    df = spark.read.parquet(f"{sf01}/access_grants.parquet")
    found = access.findings(df)
    k = access.kpis(df, found).first()
    assert k.input_records == df.count()
    assert k.total_findings == found.count()
    assert k.affected_users == found.where(F.col("user_id").isNotNull()).select("user_id").distinct().count()
