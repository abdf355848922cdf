"""Made-up export files whose findings can be counted by hand."""

import csv
import datetime as dt
import glob

from controlscope.plans import access, file_audits, file_history
from helpers import ACCESS_COLS, ACCESS_DEFAULTS, CHANGE_COLS, CHANGE_DEFAULTS, RISK_COLS, RISK_DEFAULTS

AR = "Client,Invoice #,Due,Open Amount,Status\n"


def content(cols, rows, defaults):
    return "\n".join([",".join(cols), *[",".join(str(r.get(c, defaults.get(c)) or "") for c in cols) for r in rows], ""])


def received(spark, files):
    rows = [(i, kind, f"{kind}{i}.csv", at, text) for i, kind, at, text in files]
    return spark.createDataFrame(rows, "export_id bigint, kind string, file_name string, exported_at timestamp_ntz, content string")


def day(n, hour=9):
    return dt.datetime(2026, 6, n, hour)


def grants(*rows):
    return content(ACCESS_COLS, rows, {**ACCESS_DEFAULTS, "last_login": "2026-06-01"})


def test_every_file_is_audited_alone_and_gets_all_its_tables(spark, scratch):
    files = [
        (1, "access", day(10), grants(dict(user_id="E1"), dict(user_id="E2"))),  # no finding
        (2, "access", day(20), grants(dict(user_id="E1", mfa_enabled="No"), dict(user_id="E1"))),
        (3, "access", day(20), "user_id,name\nE1,Ann\n"),
        (4, "access", day(20), grants()),
        (5, "receivables", day(10), AR + "Acme,I1,2026-06-05,10.00,Open\nAcme,I2,bad,5.00,Open\n"),
        (6, "receivables", day(10), AR + "Acme,I1,2026-06-05,10.00,Paid\n"),
        (7, "changes", day(10), content(CHANGE_COLS, [dict(change_id=f"C{i}", approved_by=None if i == 3 else "bob") for i in range(30)], CHANGE_DEFAULTS)),
        (8, "risks", day(10), content(RISK_COLS, [dict(), dict(likelihood="9"), dict(owner="")], RISK_DEFAULTS)),
        (9, "other", day(10), "x\n1\n"),
        (10, "risks", day(10), None),
    ]
    found = {(r.export_id, r.table_name): r.row_count for r in file_audits.land_file_reports(received(spark, files), f"{scratch}/out").collect()}
    assert found == {
        (1, "findings"): 0, (1, "summary"): 0, (1, "listing"): 2, (2, "findings"): 2, (2, "summary"): 2, (2, "listing"): 2,
        (5, "invoice_aging"): 2, (5, "customer_summary"): 1, (5, "exceptions"): 2, (5, "summary"): 1,
        (6, "invoice_aging"): 0, (6, "customer_summary"): 0, (6, "exceptions"): 0, (6, "summary"): 1,
        (7, "full_log"): 30, (7, "exceptions"): 1, (7, "workpaper"): 25, (7, "evidence"): 25, (7, "summary"): 1,
        (8, "scored_register"): 2, (8, "exceptions"): 1, (8, "summary"): 1,
    }

    def read(kind, table, number):
        (path,) = glob.glob(f"{scratch}/out/reports/kind={kind}/table_name={table}/export_id={number}/*.txt")
        with open(path, newline="") as file:
            return list(csv.DictReader(file))

    assert read("access", "findings", 1) == []
    with open(glob.glob(f"{scratch}/out/reports/kind=access/table_name=findings/export_id=1/*.txt")[0]) as file:
        assert file.read().strip().split(",") == list(access.FINDING_COLUMNS)
    assert [r["days_past_due"] for r in read("receivables", "invoice_aging", 5)] == ["5", ""]
    (summary,) = read("receivables", "summary", 6)
    assert (summary["open_invoices"], summary["total_open_balance"], summary["as_of_date"]) == ("0", "0.00", "2026-06-10")
    rejected = {r.export_id: r.missing for r in spark.read.csv(f"{scratch}/out/rejected", header=True).collect()}
    assert set(rejected) == {"3", "9", "10"} and rejected["3"].startswith("email, department")


def test_parameters_come_from_the_caller(spark, scratch):
    files = received(spark, [(1, "access", day(20), grants(dict(last_login="2026-06-01")))])
    strict = file_audits.FileAuditConfig(access=access.AccessConfig(dormant_days=10))
    count = lambda cfg, base: {r.table_name: r.row_count for r in file_audits.land_file_reports(files, base, cfg).collect()}["findings"]
    assert (count(file_audits.FileAuditConfig(), f"{scratch}/a"), count(strict, f"{scratch}/b")) == (0, 1)


def _one():
    from pyspark.sql import functions as F
    return F.lit(1).cast("bigint")


def _date():
    from pyspark.sql import functions as F
    return F.lit(dt.date(2026, 6, 30))


def test_findings_are_followed_through_exports(spark):
    off, on = dict(user_id=" e1", mfa_enabled="No", system="CRM"), dict(user_id="E1", system="CRM")
    files = file_audits.accepted(received(spark, [
        (5, "access", day(1), grants(off)), (4, "access", day(2), grants(dict(off, role="dba"))), (3, "access", day(3), "broken\n1\n"),
        (2, "access", day(4), grants(on)), (1, "access", day(5), grants(off)), (9, "risks", day(2), content(RISK_COLS, [dict(owner="")], RISK_DEFAULTS)),
    ]))
    found = file_history.findings(files, "access").unionByName(file_history.findings(files, "risks"))
    rows = {tuple(r) for r in file_history.track_findings(found, file_history.snapshots(files)).collect()}
    assert rows == {
        ("access", "e1", access.MFA_STANDARD, 5, "Medium", day(1), day(2), 1),
        ("access", "e1", access.MFA_SENSITIVE, 4, "Critical", day(2), day(4), 1),
        ("access", "e1", access.MFA_STANDARD, 1, "Medium", day(5), None, 1),
        ("risks", "r-1", "No Owner Assigned", 9, "High", day(2), None, 1),
    }


def test_leavers_lose_their_access_in_time_or_not(spark):
    user = lambda name, status, system="erp": (name, system, status == "gone")
    exports = [(day(1, 0), [user("a", ""), user("b", "gone"), user("c", "gone")]), (day(1, 12), [user("a", "gone"), user("a", "", "crm"), user("c", "gone")]),
               (day(2, 6), [user("a", "gone")]), (day(3, 0), [user("a", "gone", "crm"), user("c", "")]), (day(9), [user("c", "gone")])]
    numbered = spark.createDataFrame([("access", i, i + 100, at) for i, (at, _) in enumerate(exports)], "kind string, number bigint, export_id bigint, exported_at timestamp_ntz")
    held = spark.createDataFrame([(i + 100, *row) for i, (_, rows) in enumerate(exports) for row in rows], "export_id bigint, user_id string, system string, is_terminated boolean")
    rows = {tuple(r) for r in file_history.leaver_access(held, numbered).collect()}
    assert rows == {
        ("a", "erp", 101, day(1, 12), day(2, 6), day(3, 0), "Not evidenced"), ("a", "crm", 101, day(1, 12), day(3, 0), day(9), "Exception noted"),
        ("b", "erp", 100, day(1, 0), day(1, 0), day(1, 12), "Effective"), ("c", "erp", 100, day(1, 0), day(1, 12), day(2, 6), "Not evidenced"),
        ("c", "erp", 104, day(9), day(9), None, "Not evidenced"),
    }


def test_users_of_any_period_come_from_stored_sketches(spark):
    month = lambda n: dt.datetime(2026, n, 5)
    files = spark.createDataFrame([(1, month(1)), (2, month(1)), (3, month(3)), (4, month(4))], "export_id bigint, exported_at timestamp_ntz")
    found = spark.range(40_000).selectExpr("1 + id % 2 as export_id", "concat(' U', id % 30000) as subject").unionByName(spark.range(20_000).selectExpr("3 as export_id", "concat('u', id + 20000) as subject"))
    rows = {(r.first_month.month, r.last_month.month): r.users for r in file_history.users_by_period(file_history.user_sketches(found, files)).collect()}
    exact = {(1, 1): 30_000, (1, 3): 40_000, (1, 4): 40_000, (3, 3): 20_000, (3, 4): 20_000, (4, 4): 0}
    assert rows.keys() == exact.keys() and all(abs(rows[k] - n) <= 0.03 * n for k, n in exact.items())
