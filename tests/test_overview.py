"""Cross-area views over a few rows whose findings were worked out by hand."""

import dataclasses
import datetime as dt

import pytest

from controlscope.plans import overview
from controlscope.plans.access import AccessConfig
from controlscope.plans.overview import AuditConfig
from helpers import ACCESS_COLS, ACCESS_DEFAULTS, AR_COLS, CHANGE_COLS, CHANGE_DEFAULTS, RISK_COLS, RISK_DEFAULTS, table

FINDINGS = {
    ("access", 1, "E1", "Terminated User — Active Access", "Critical"),
    ("access", 2, "E2", "MFA Not Enabled — Privileged/Sensitive System", "High"),
    ("access", 3, "E3", "Dormant Account", "Medium"),
    ("access", 4, "E4", "Duplicate Access — Same User, Same System", "High"),
    ("receivables", 1, "INV-1", "Severely Aged Receivable", "Critical"),
    ("receivables", None, "Acme", "Concentration Risk — High Overdue Exposure", "Critical"),
    ("changes", 2, "CHG-2", "Missing Approval", "Critical"),
    ("risks", 1, "R-1", "No Owner Assigned", "High"),
}


@pytest.fixture()
def folder(spark, scratch):
    tables = {
        "access_grants": table(spark, ACCESS_COLS, [
            {"status": "Terminated"}, {"user_id": "E2", "mfa_enabled": "No"}, {"user_id": "E3", "system": "Wiki", "last_login": "2026-03-01"},
            {"user_id": "E4"}, {"user_id": "E4"}], ACCESS_DEFAULTS),
        "ar_invoices": table(spark, AR_COLS, [
            {"customer": "Acme", "invoice_number": "INV-1", "due_date": "2026-01-01", "amount": "900"},
            {"customer": "Bolt", "invoice_number": "INV-2", "due_date": "2026-07-01", "amount": "100"}], {"invoice_date": "2025-12-01", "status": "Open"}),
        "change_log": table(spark, CHANGE_COLS, [{}, {"change_id": "CHG-2", "approved_by": " "}], CHANGE_DEFAULTS),
        "risk_register": table(spark, RISK_COLS, [{"owner": ""}, {"risk_id": "R-2"}], RISK_DEFAULTS),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_findings_of_all_areas(spark, folder):
    assert rows(overview.findings_union(spark, folder)) == FINDINGS
    assert rows(overview.severity_counts(spark, folder)) == {
        ("access", "Critical", 1), ("access", "High", 2), ("access", "Medium", 1),
        ("receivables", "Critical", 2), ("changes", "Critical", 1), ("risks", "High", 1)}
    assert rows(overview.overview(spark, folder)) == {
        ("access", 5, 4, 1, 2, 1, 0, 4), ("receivables", 2, 2, 2, 0, 0, 0, 2), ("changes", 2, 1, 1, 0, 0, 0, 1), ("risks", 2, 1, 0, 1, 0, 0, 1)}


def test_fan_out_leaves_out_findings_that_span_rows(spark, folder):
    found = overview.row_rule_findings(spark, folder)
    spanning = ("Duplicate Access — Same User, Same System", "Concentration Risk — High Overdue Exposure")
    assert rows(found.select("area", "row_id", "finding_type", "severity")) == {(a, r, t, s) for a, r, _, t, s in FINDINGS if t not in spanning}
    assert found.where("detail = '' or recommendation = ''").isEmpty()
