"""Builders for small raw-export tables (every business column a string)."""

from pyspark.sql import DataFrame, SparkSession

ACCESS_COLS = ("user_id", "name", "email", "department", "role", "system", "access_level",
               "last_login", "status", "mfa_enabled")
AR_COLS = ("customer", "invoice_number", "invoice_date", "due_date", "amount", "status")
CHANGE_COLS = ("change_id", "description", "category", "requested_by", "approved_by",
               "implemented_by", "request_date", "approval_date", "implementation_date", "status",
               "is_emergency", "tested")
RISK_COLS = ("risk_id", "risk_description", "category", "likelihood", "impact",
             "control_description", "control_effectiveness", "owner", "mitigation_due_date",
             "status")


def table(spark: SparkSession, cols, rows: list[dict], defaults: dict | None = None) -> DataFrame:
    """One row per dict; missing keys take ``defaults`` or null; row_id from 1."""
    defaults = defaults or {}
    data = []
    for i, r in enumerate(rows, start=1):
        data.append((r.get("row_id", i), *[r.get(c, defaults.get(c)) for c in cols]))
    schema = "row_id bigint, " + ", ".join(f"{c} string" for c in cols)
    return spark.createDataFrame(data, schema)


ACCESS_DEFAULTS = dict(user_id="E1", name="Ann Example", email="ann@example.test",
                       department="Finance", role="Analyst", system="ERP", access_level="Read",
                       last_login="2026-06-01", status="Active", mfa_enabled="Yes")
CHANGE_DEFAULTS = dict(change_id="CHG-1", description="Patch", category="Normal",
                       requested_by="alice", approved_by="bob", implemented_by="carol",
                       request_date="2026-01-01", approval_date="2026-01-02",
                       implementation_date="2026-01-03", status="Completed", is_emergency="No",
                       tested="Yes")
RISK_DEFAULTS = dict(risk_id="R-1", risk_description="Example risk", category="IT", likelihood="3",
                     impact="3", control_description="Review", control_effectiveness="medium",
                     owner="Owner Person", mitigation_due_date="2026-12-31", status="Open")
