"""Received CSV export files, one file per row of a ``raw_exports`` table.

Each ``content`` value is a whole CSV file. Parsing stays inside the JVM:
a regular expression splits records at line ends outside quotes, a second
one splits fields at commas outside quotes, and quoted fields are unquoted
(doubled quotes become one). Columns are then picked by header position with
``array_position``/``element_at``, so turning files into typed records is a
projection, and each file is handled independently.

Landing is idempotent: every run writes under its own ``run=<id>`` folder
and the file ledger, written last, decides which runs are visible. A file
already in the ledger is never landed again, and a crashed run leaves
nothing visible.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from controlscope.plans import access, changes, receivables, risks

from controlscope.sources.tables import read_existing, read_table
from controlscope.sources.tokens import NONE_KEPT_UNDER, NULL_TOKENS

# Text up to a comma or the end of the record; a carriage return that no line
# feed follows is part of it.
_PLAIN = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
# A field is quoted only if it starts with a quote. It runs to its closing
# quote, or to the end of the text without one; what follows is kept as it is.
_ANY_FIELD = r'(?:"(?:[^"]++|"")*+(?:"|\z)' + _PLAIN + r'|(?!")' + _PLAIN + r")"
# One record: fields separated by commas, ended by LF, CRLF or the end.
RECORD = "(" + _ANY_FIELD + "(?:," + _ANY_FIELD + r")*+)(?:\r?\n|\z)"
# One field, preceded by a comma (a comma is prepended to every record).
FIELD = ",(" + _ANY_FIELD + ")"
_QUOTED = r'(?s)^"((?:[^"]++|"")*+)(?:"(.*))?$'
BOM = "﻿"

REQUIRED_BY_KIND: dict[str, tuple[str, ...]] = {
    "access": access.REQUIRED,
    "changes": changes.REQUIRED,
    "risks": risks.REQUIRED,
}
RECEIVABLES = "receivables"
KINDS = ("access", "receivables", "changes", "risks")


def _unquote(f: Column) -> Column:
    inside = F.regexp_replace(F.regexp_extract(f, _QUOTED, 1), '""', '"')
    return F.when(f.startswith('"'), F.concat(inside, F.regexp_extract(f, _QUOTED, 2))).otherwise(f)


def split_records(content: Column) -> Column:
    """Records of a CSV text (byte-order mark dropped, blank lines skipped)."""
    body = F.regexp_replace(content, "^" + BOM, "")
    return F.filter(F.regexp_extract_all(body, F.lit(RECORD), 1), lambda r: r != F.lit(""))


def split_fields(record: Column) -> Column:
    """Unquoted field texts of one record."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), 1)
    return F.transform(raw, _unquote)


def parse_files(raw: DataFrame) -> DataFrame:
    """One row per file: header (as written) and its data records, each an
    array of field values with missing-value tokens as null.

    Files are dealt out over the tasks first: a table of them is small for the
    work they make, and is often stored in a piece that one task reads. Their
    number is given, as Spark would merge partitions of so few bytes again."""
    slots = raw.sparkSession.sparkContext.defaultParallelism
    recs = raw.repartition(2 * slots, "export_id").select(
        "export_id", "kind", "file_name", "exported_at", split_records(F.col("content")).alias("_recs")
    )
    with_header = recs.select(
        "export_id", "kind", "file_name", "exported_at",
        F.coalesce(split_fields(F.try_element_at("_recs", F.lit(1))), F.array().cast("array<string>")).alias("header"),
        F.coalesce(F.slice("_recs", 2, F.greatest(F.size("_recs") - 1, F.lit(1))),
                   F.array().cast("array<string>")).alias("_data"),
        F.size("_recs").alias("_n"),
    )
    tokens = F.array(*[F.lit(t) for t in NULL_TOKENS])

    def clean_record(rec: Column) -> Column:
        fields = split_fields(rec)
        return F.transform(
            fields,
            lambda v, i: F.when(
                F.array_contains(tokens, v)
                & ~((v == F.lit("None")) & F.try_element_at("header", i + 1).eqNullSafe(F.lit(NONE_KEPT_UNDER))),
                F.lit(None).cast("string"),
            ).otherwise(v),
        )

    return with_header.select(
        "export_id", "kind", "file_name", "exported_at", "header",
        F.when(F.col("_n") > 1, F.transform("_data", clean_record))
        .otherwise(F.array().cast("array<array<string>>")).alias("records"),
    )


def scan_cells(parsed: DataFrame) -> DataFrame:
    """One row per data field: file, record number, column number, header
    name and value (1-based numbers)."""
    recs = parsed.select("export_id", "kind", "header",
                         F.posexplode("records").alias("_r", "_fields"))
    cells = recs.select("export_id", "kind", "header", (F.col("_r") + 1).alias("record_no"),
                        F.posexplode("_fields").alias("_c", "value"))
    return cells.select(
        "export_id", "kind",
        F.col("record_no").cast("int").alias("record_no"),
        (F.col("_c") + 1).cast("int").alias("column_no"),
        F.try_element_at("header", F.col("_c") + 1).alias("column_name"),
        "value",
    )


def _clean_header(header: Column) -> Column:
    return F.transform(
        header, lambda h: F.lower(F.regexp_replace(F.regexp_replace(h, BOM, ""),
                                                   r"(?U)^\s+|\s+\z", ""))
    )


def receivable_header_columns(header: Column) -> dict[str, Column]:
    """Per canonical receivables field, the matched header as written (minus
    a byte-order mark), or null; the first listed alias present wins."""
    cleaned = _clean_header(header)
    out = {}
    for field, aliases in receivables.ALIASES.items():
        picks = [
            F.when(F.array_contains(cleaned, a),
                   F.regexp_replace(F.element_at(header, F.array_position(cleaned, a).cast("int")), BOM, ""))
            for a in aliases
        ]
        out[field] = F.coalesce(*picks)
    return out


def _receivable_positions(header: Column) -> dict[str, Column]:
    cleaned = _clean_header(header)
    out = {}
    for field, aliases in receivables.ALIASES.items():
        out[field] = F.coalesce(*[
            F.when(F.array_contains(cleaned, a), F.array_position(cleaned, a)) for a in aliases
        ])
    return out


def _missing_list(names: Sequence[str], present: Sequence[Column]) -> Column:
    items = [F.when(~p, F.lit(n)) for n, p in zip(names, present)]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def missing_for_kind(kind: str, header: Column) -> Column:
    """Required headers (or receivables fields) of one kind absent from a
    header, in listed order."""
    if kind == RECEIVABLES:
        pos = _receivable_positions(header)
        required = [f for f in receivables.FIELDS if f not in receivables.OPTIONAL]
        return _missing_list(required, [pos[f].isNotNull() for f in required])
    required = REQUIRED_BY_KIND[kind]
    return _missing_list(required, [F.array_contains(header, c) for c in required])


def missing_required(kind: Column, header: Column) -> Column:
    """Required headers (or receivables fields) absent, in listed order."""
    expr = None
    for k, required in REQUIRED_BY_KIND.items():
        miss = _missing_list(required, [F.array_contains(header, c) for c in required])
        expr = F.when(kind == k, miss) if expr is None else expr.when(kind == k, miss)
    pos = _receivable_positions(header)
    rec_required = [f for f in receivables.FIELDS if f not in receivables.OPTIONAL]
    rec_miss = _missing_list(rec_required, [pos[f].isNotNull() for f in rec_required])
    expr = expr.when(kind == RECEIVABLES, rec_miss)
    return expr.otherwise(F.array(F.lit("kind")))


def accepted_files(parsed: DataFrame) -> DataFrame:
    """Parsed files whose header passes the check of their kind."""
    return parsed.where(F.size(missing_required(F.col("kind"), F.col("header"))) == 0)


def conform_files(parsed: DataFrame) -> DataFrame:
    """Per file: which required columns are missing and whether it passes."""
    return parsed.select(
        "export_id", "kind", "file_name",
        missing_required(F.col("kind"), F.col("header")).alias("missing"),
        F.size("records").cast("bigint").alias("records"),
    ).select(
        "export_id", "kind", "file_name", "records", (F.size("missing") == 0).alias("accepted"), "missing",
    )


def resolve_receivable_files(parsed: DataFrame) -> DataFrame:
    """For each receivables file, the header supplying each field."""
    rec = parsed.where(F.col("kind") == RECEIVABLES)
    cols = receivable_header_columns(F.col("header"))
    missing = missing_required(F.col("kind"), F.col("header"))
    return rec.select(
        "export_id",
        *[cols[f].alias(f"{f}_col") for f in receivables.FIELDS],
        missing.alias("missing"),
    ).select("*", (F.size("missing") == 0).alias("accepted"))


def canonical_columns(kind: str) -> tuple[str, ...]:
    return receivables.FIELDS if kind == RECEIVABLES else REQUIRED_BY_KIND[kind]


def records_of_kind(parsed: DataFrame, kind: str, accepted_only: bool = True, keys: Sequence[str] = ("export_id",)) -> DataFrame:
    """Records of one kind with canonical column names, record_no and the
    columns of their file in ``keys``."""
    files = parsed.where(F.col("kind") == kind)
    if accepted_only:
        files = files.where(F.size(missing_for_kind(kind, F.col("header"))) == 0)
    if kind == RECEIVABLES:
        pos = _receivable_positions(F.col("header"))
    else:
        pos = {c: F.array_position(F.col("header"), c) for c in REQUIRED_BY_KIND[kind]}
    names = canonical_columns(kind)
    with_pos = files.select(
        *keys, F.posexplode("records").alias("_r", "_fields"),
        *[F.coalesce(pos[c], F.lit(0)).cast("int").alias(f"_p{i}") for i, c in enumerate(names)],
    )
    return with_pos.select(
        *keys,
        (F.col("_r") + 1).cast("bigint").alias("record_no"),
        *[F.when(F.col(f"_p{i}") > 0, F.try_element_at("_fields", F.col(f"_p{i}"))).alias(c)
          for i, c in enumerate(names)],
    )


# Landing ---------------------------------------------------------------------

def ledger(spark: SparkSession, base: str) -> DataFrame | None:
    """Files landed so far (one row per export file), or None if none."""
    return read_existing(spark, f"{base}/ledger")


def land_exports(parsed: DataFrame, base: str, run_id: str | None = None) -> DataFrame:
    """Land accepted records per kind and quarantine rejected files.

    Files already in the ledger are skipped, so re-running over the same
    files lands nothing twice. Every output of this run goes under
    ``run=<run_id>`` and is overwritten if the same run is replayed; the
    ledger entry is written last. Returns this run's per-file report."""
    spark = parsed.sparkSession
    run_id = run_id or uuid.uuid4().hex
    report = conform_files(parsed)
    done = ledger(spark, base)
    if done is not None:
        done = done.where(F.col("run") != run_id).select("export_id")
        report = report.join(done, "export_id", "left_anti")
        parsed = parsed.join(done, "export_id", "left_anti")
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    report = report.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for kind in KINDS:
            recs = records_of_kind(parsed, kind)
            recs.write.mode("overwrite").parquet(f"{base}/records/{kind}/run={run_id}")
        rejected = report.where(~F.col("accepted")).join(
            parsed.select("export_id", "header"), "export_id"
        )
        rejected.write.mode("overwrite").parquet(f"{base}/quarantine/run={run_id}")
        report.write.mode("overwrite").parquet(f"{base}/ledger/run={run_id}")
    finally:
        parsed.unpersist()
        report.unpersist()
    return spark.read.parquet(f"{base}/ledger/run={run_id}")


def landed_records(spark: SparkSession, base: str, kind: str) -> DataFrame:
    """Visible landed records of one kind: only runs recorded in the ledger."""
    recs = spark.read.parquet(f"{base}/records/{kind}")
    runs = spark.read.parquet(f"{base}/ledger").select("export_id", "run").distinct()
    return recs.join(runs, ["export_id", "run"], "left_semi")


REPORT_COLUMNS = ("export_id", "kind", "file_name", "records", "accepted", "missing")


# Table-level entry points: (spark, folder holding the export tables).

def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return parse_files(read_table(spark, folder, "raw_exports"))


def csv_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    return scan_cells(_parsed(spark, folder))


def conform_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    return conform_files(_parsed(spark, folder)).select("export_id", "kind", "missing", "accepted")


def resolve_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    return resolve_receivable_files(_parsed(spark, folder))


def export_ingest_job(spark: SparkSession, folder: str, landing: str | None = None) -> DataFrame:
    """Parse, check and land every export file; report one row per file.

    ``landing`` is the folder that records are kept in from run to run: files
    that it already has are not landed again. Without one, a new folder is
    made."""
    from controlscope.session import new_output_folder
    base = landing or new_output_folder(spark, "export_ingest")
    land_exports(_parsed(spark, folder), base)
    return spark.read.parquet(f"{base}/ledger").select(*REPORT_COLUMNS)
