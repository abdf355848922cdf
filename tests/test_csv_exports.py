import csv
import io

from pyspark.sql import functions as F

from controlscope.sources import csv_exports as X

ACCESS_HEADER = "user_id,name,email,department,role,system,access_level,last_login,status,mfa_enabled"


def _raw(spark, files):
    rows = [(i, kind, f"f{i}.csv", content) for i, (kind, content) in enumerate(files, start=1)]
    return spark.createDataFrame(rows, "export_id long, kind string, file_name string, content string") \
        .withColumn("exported_at", F.current_timestamp().cast("timestamp_ntz"))


def _python_parse(content):
    if content.startswith("﻿"):
        content = content[1:]
    rows = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
    header = rows[0]
    data = [[None if v in X.NULL_TOKENS and not (v == "None" and header[i] == "control_effectiveness")
             else v for i, v in enumerate(r)] for r in rows[1:]]
    return header, data


# Made-up export files covering quoting, line ends, byte-order marks and null tokens.
EDGE_FILES = [
    ("access", "﻿" + ACCESS_HEADER + "\r\nE1,\"Doe, Jane\",j@x.test,IT,Analyst,ERP,Read,NA,Active,\r\n"
     "E2,\"Quote \"\"Q\"\" Here\",,\" Sales \",Analyst,CRM,Read,2026-01-01,Active,Yes"),
    ("changes", "change_id,description,category\nC1,\"multi\nline, with comma\",Normal\n"
     "C2,,null\n\nC3,\"\",#N/A\n"),
    ("risks", "risk_id,control_effectiveness,owner\nR1,None,None\nR2,N/A,\n"),
]


def test_parser_matches_python_csv(spark):
    parsed = X.parse_files(_raw(spark, EDGE_FILES)).orderBy("export_id").collect()
    for row, (_, content) in zip(parsed, EDGE_FILES):
        header, data = _python_parse(content)
        assert list(row.header) == header
        assert [list(r) for r in row.records] == data


def test_parser_matches_python_csv_on_received_files(spark, sf01):
    raw = spark.read.parquet(f"{sf01}/raw_exports.parquet")
    parsed = {r.export_id: r for r in X.parse_files(raw).collect()}
    for r in raw.collect():
        header, data = _python_parse(r.content)
        assert list(parsed[r.export_id].header) == header
        assert [list(x) for x in parsed[r.export_id].records] == data


def test_cells_and_missing_columns(spark):
    files = EDGE_FILES + [("receivables", " Customer Name ,Invoice #,Payment Due Date,Open Amount,Status\nA,1,2026-01-01,5,Open\n"),
                          ("receivables", "Client,Amount,Due\nA,5,2026-01-01\n")]
    parsed = X.parse_files(_raw(spark, files))
    cells = X.scan_cells(parsed).where("export_id = 1 and record_no = 1").orderBy("column_no").collect()
    assert [c.column_name for c in cells][:3] == ["user_id", "name", "email"]
    assert [c.value for c in cells][:2] == ["E1", "Doe, Jane"]
    conform = {r.export_id: (list(r.missing), r.accepted) for r in X.conform_files(parsed).collect()}
    assert conform[1] == ([], True)
    assert conform[2][1] is False and conform[2][0][0] == "requested_by"
    assert conform[4] == ([], True)
    assert conform[5] == (["invoice_number", "status"], False)
    resolved = {r.export_id: r for r in X.resolve_receivable_files(parsed).collect()}
    assert resolved[4].customer_col == " Customer Name " and resolved[4].invoice_date_col is None


def test_records_of_kind_use_aliases(spark):
    files = [("receivables", "Client,Invoice,Due,Amount,Payment Status,Extra\nAcme,INV-1,1/5/2026,\"$1,000.00\",open,x\n")]
    recs = X.records_of_kind(X.parse_files(_raw(spark, files)), "receivables").collect()
    assert [(r.customer, r.invoice_number, r.due_date, r.balance, r.status, r.invoice_date) for r in recs] == [
        ("Acme", "INV-1", "1/5/2026", "$1,000.00", "open", None)]


def test_landing_is_idempotent(spark, scratch):
    files = EDGE_FILES + [("access", "user_id\nE1\n")]
    parsed = X.parse_files(_raw(spark, files))
    first = X.land_exports(parsed, scratch)
    assert first.count() == 4
    second = X.land_exports(parsed, scratch)
    assert second.count() == 0
    landed = X.landed_records(spark, scratch, "access")
    assert landed.count() == 2
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 3


def test_parser_keeps_stray_quotes_and_carriage_returns(spark):
    contents = ['id,size\nC1,5" rack\nC2,"a"b"c\n', 'id,size\n1,"x', "id,size\r\n1,a\rb\r\n2,\"q\r\n\"\r\n"]
    rows = X.parse_files(_raw(spark, [("changes", c) for c in contents])).orderBy("export_id").collect()
    assert [[list(r) for r in row.records] for row in rows] == [
        [["C1", '5" rack'], ["C2", 'ab"c']], [["1", "x"]], [["1", "a\rb"], ["2", "q\r\n"]]]


def test_empty_files_and_long_records_stop_nothing(spark, scratch):
    # made-up broken files among good ones
    files = [("access", ""), ("risks", "risk_id\nR1,None,None\n"), ("access", ACCESS_HEADER + "\nE1\n"), ("access", None)]
    parsed = X.parse_files(_raw(spark, files))
    assert X.scan_cells(parsed).where("export_id = 2").count() == 3
    report = {r.export_id: r.accepted for r in X.land_exports(parsed, f"{scratch}/landed").collect()}
    assert report == {1: False, 2: False, 3: True, 4: False}


def test_ingest_twice_into_one_folder_lands_once(spark, sf01, scratch):
    first = X.export_ingest_job(spark, sf01, f"{scratch}/landed").count()
    before = X.landed_records(spark, f"{scratch}/landed", "risks").count()
    assert X.export_ingest_job(spark, sf01, f"{scratch}/landed").count() == first
    assert X.landed_records(spark, f"{scratch}/landed", "risks").count() == before > 0


def test_files_stored_in_one_piece_are_parsed_by_many_tasks(spark):
    raw = _raw(spark, [("access", f"user_id\nmade-up {i}\n") for i in range(40)]).coalesce(1)
    parsed = X.parse_files(raw)
    assert parsed.select(F.spark_partition_id()).distinct().count() > 4
    assert sorted(r.records[0][0] for r in parsed.collect()) == sorted(f"made-up {i}" for i in range(40))
