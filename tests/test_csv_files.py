import os

from controlscope.plans import access
from controlscope.sources.csv_files import read_export_csv

# Made-up export: quoted comma and line break, padded values, missing tokens.
CONTENT = (
    "user_id,name,email,department,role,system,access_level,last_login,status,mfa_enabled\n"
    'E1,"Doe, Jane",j@x.test, IT ,Analyst,ERP,Read,N/A,Active,\n'
    'E2,"Line\nBreak",,Sales,DBA,CRM,Admin,2026-01-01,Active,No\n'
    "007,None,,Finance,Analyst,ERP,Read,2026-06-01,Active,NULL\n"
)


def test_read_export_csv_keeps_text_and_order(spark, scratch):
    path = os.path.join(scratch, "access.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(CONTENT)
    df = read_export_csv(spark, path)
    rows = df.orderBy("row_id").collect()
    assert [r.user_id for r in rows] == ["E1", "E2", "007"]
    assert rows[0].name == "Doe, Jane" and rows[0].department == " IT "
    assert rows[0].last_login is None and rows[0].mfa_enabled is None
    assert rows[1].name == "Line\nBreak" and rows[1].email is None
    assert rows[2].name is None and rows[2].mfa_enabled is None
    found = {(r.user_id, r.finding_type) for r in access.findings(df).collect()}
    assert ("E1", access.DORMANT) in found and ("E2", access.MFA_SENSITIVE) in found


def test_none_is_kept_as_control_effectiveness(spark, scratch):
    path = os.path.join(scratch, "risks.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("risk_id,control_effectiveness,owner\nR1,None,None\nR2,NA,x\n")
    rows = read_export_csv(spark, path).orderBy("row_id").collect()
    assert [(r.control_effectiveness, r.owner) for r in rows] == [("None", None), (None, "x")]
