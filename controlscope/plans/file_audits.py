"""Audits of received export files, each file a population of its own.

All files of a kind are audited together: what tells them apart, the file's id
and its as-of date, is part of every grouping key. Windows cover one file, which
arrived as a single row and so fits a task. The report tables of every file are
written as CSV with a header, also those without rows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from controlscope.operators.sampling import hash_key, sample_target_column
from controlscope.plans import access, changes, receivables, risks
from controlscope.plans.overview import AuditConfig
from controlscope.session import checkpoint_root, new_output_folder
from controlscope.sources import csv_exports
from controlscope.sources.reports import CSV_WRITE_OPTIONS
from controlscope.sources.tables import read_table

KEYS = ("export_id", "as_of")


@dataclass(frozen=True)
class FileAuditConfig(AuditConfig):
    """Audit parameters by kind. Each file's as-of date is the day it was
    exported, whatever these say."""

    def of(self, kind: str):
        return replace(getattr(self, kind), as_of=F.col("as_of"))


def parsed(received: DataFrame) -> DataFrame:
    """All files, parsed once and kept, with their as-of date."""
    checkpoint_root(received.sparkSession)
    return csv_exports.parse_files(received).withColumn("as_of", F.col("exported_at").cast("date")).checkpoint(eager=True)


def accepted(received: DataFrame) -> DataFrame:
    """Accepted files with their as-of date, parsed once and kept."""
    return csv_exports.accepted_files(parsed(received))


def records(files: DataFrame, kind: str) -> DataFrame:
    return csv_exports.records_of_kind(files, kind, accepted_only=False, keys=KEYS).withColumnRenamed("record_no", "row_id")


def _populations(files: DataFrame, kind: str) -> DataFrame:
    return files.where((F.col("kind") == kind) & (F.size("records") > 0)).select(*KEYS)


def access_tables(files: DataFrame, cfg: access.AccessConfig) -> dict[str, DataFrame]:
    rows = records(files, "access")
    found = access.findings(rows, cfg, KEYS)
    return {"findings": found, "summary": access.summary(found, KEYS), "listing": access.listing(rows, KEYS)}


def receivables_tables(files: DataFrame, cfg: receivables.AgingConfig) -> dict[str, DataFrame]:
    aged = receivables.aged(receivables.open_items(receivables.normalize(records(files, "receivables"), KEYS)), cfg)
    roll = receivables.rollup(aged, KEYS)
    found = receivables.exceptions(aged, roll, cfg, KEYS)
    rank = F.row_number().over(Window.partitionBy(*KEYS).orderBy(*receivables.rank_order()))
    return {
        "invoice_aging": receivables.invoice_listing(aged, KEYS),
        "customer_summary": roll.withColumn("rank", rank).select(*KEYS, *receivables.SUMMARY_COLUMNS),
        "exceptions": found,
        "summary": receivables.executive_summary(roll, found, cfg, _populations(files, "receivables")),
    }


def change_sample(prepared: DataFrame, cfg: changes.ChangeConfig) -> DataFrame:
    """The audit sample of every file, with the figures that it was drawn by."""
    file, emergency = Window.partitionBy(*KEYS), F.col("is_emergency_flag")
    draw = Window.partitionBy(*KEYS, "is_emergency_flag").orderBy(hash_key(cfg.seed, F.col("change_id")), "row_id")
    sized = prepared.select("*", F.count("*").over(file).alias("_population"), F.count_if(emergency).over(file).alias("_emergencies"), F.row_number().over(draw).alias("_draw"))
    sized = sized.withColumn("_target", sample_target_column(F.col("_population"), cfg.sample_size))
    fill = F.least(F.greatest(F.lit(0), F.col("_target") - F.col("_emergencies")), F.col("_population") - F.col("_emergencies"))
    chosen = sized.withColumn("_random", fill).where(emergency | (F.col("_draw") <= F.col("_random")))
    return chosen.select(
        "*", F.when(emergency, changes.TARGETED).otherwise(changes.random_label(cfg.seed)).alias("selection_method"),
        F.row_number().over(file.orderBy(F.col("change_id").asc_nulls_first(), "row_id")).alias("sample_number"),
    )


def _change_summary(drawn: DataFrame, found: DataFrame, cfg: changes.ChangeConfig) -> DataFrame:
    figures = ("_population", "_target", "_emergencies", "_random")
    population, target, emergencies, random = map(F.col, figures)
    counted = found.groupBy(*KEYS).agg(F.count("*").alias("exceptions"))
    return drawn.groupBy(*KEYS, *figures).agg(F.count("*").alias("_drawn")).join(counted, list(KEYS), "left").select(
        *KEYS, F.lit(changes.AUDIT_PERIOD).alias("audit_period"), population.alias("population"),
        emergencies.alias("emergency_changes"), (population - emergencies).alias("normal_changes"),
        F.col("_drawn").alias("sample_size_selected"), emergencies.alias("targeted"), random.alias("random_count"),
        F.coalesce("exceptions", F.lit(0)).alias("exceptions"),
        F.format_string(changes.METHOD, population, target, emergencies, random, F.lit(cfg.seed)).alias("sampling_method"),
        F.col("as_of").alias("run_date"),
    )


def changes_tables(files: DataFrame, cfg: changes.ChangeConfig) -> dict[str, DataFrame]:
    prepared = changes.prepare(records(files, "changes"))
    found, drawn = changes.exceptions(prepared, cfg, keys=KEYS), change_sample(prepared, cfg)
    return {
        "full_log": changes.listing(prepared, KEYS), "exceptions": found, "workpaper": changes.workpaper(drawn, found, KEYS),
        "evidence": changes.evidence(drawn, KEYS), "summary": _change_summary(drawn, found, cfg),
    }


def risks_tables(files: DataFrame, cfg: risks.RiskConfig) -> dict[str, DataFrame]:
    scored = risks.score(records(files, "risks"), cfg)
    found = risks.exceptions(scored, cfg, keys=KEYS)
    rank = F.row_number().over(Window.partitionBy(*KEYS).orderBy(*risks.rank_order()))
    return {
        "scored_register": risks.display(scored, KEYS).withColumn("rank", rank).select(*KEYS, *risks.REGISTER_COLUMNS),
        "exceptions": found,
        "summary": risks.executive_summary(scored, found, cfg, _populations(files, "risks")),
    }


TABLES = {"access": access_tables, "receivables": receivables_tables, "changes": changes_tables, "risks": risks_tables}


def _lines(table: DataFrame, populations: DataFrame, kind: str, name: str) -> DataFrame:
    """A table as CSV lines: a header for every population, then its rows in the
    order of their first column where that is a number."""
    columns = [c for c in table.columns if c not in KEYS]
    options = {k: v for k, v in CSV_WRITE_OPTIONS.items() if k != "header"}
    place = F.coalesce(F.col(columns[0]).cast("string").try_cast("double"), F.lit(0.0))
    head = populations.select("export_id", F.lit(-1.0).alias("place"), F.lit(",".join(columns)).alias("line"))
    rows = table.select("export_id", place.alias("place"), F.to_csv(F.struct(*columns), options).alias("line"))
    return head.unionByName(rows).select("export_id", F.lit(kind).alias("kind"), F.lit(name).alias("table_name"), "place", "line")


def land_file_reports(received: DataFrame, base: str, cfg: FileAuditConfig = FileAuditConfig()) -> DataFrame:
    """Audit every accepted file that has records and write its report tables to
    ``<base>/reports/kind=<kind>/table_name=<table>/export_id=<id>``, one headed
    CSV each. Rejected files are listed in ``<base>/rejected`` with what they
    lack; they don't affect others.

    Returns export_id, kind, table_name and row_count for every table written."""
    spark = received.sparkSession
    every = parsed(received)
    files, lines = csv_exports.accepted_files(every), None
    for kind, tables in TABLES.items():
        populations = _populations(files, kind)
        for name, table in tables(files, cfg.of(kind)).items():
            part = _lines(table, populations, kind, name)
            lines = part if lines is None else lines.unionByName(part)
    work = new_output_folder(spark, "report-lines")
    lines.write.parquet(work)
    lines = spark.read.parquet(work)
    files_of = ["kind", "table_name", "export_id"]
    lines.repartition(*files_of).sortWithinPartitions(*files_of, "place").drop("place").write.partitionBy(*files_of).text(f"{base}/reports")
    csv_exports.conform_files(every).where("not accepted").select("export_id", "kind", "file_name", F.array_join("missing", ", ").alias("missing")).write.options(**CSV_WRITE_OPTIONS).csv(f"{base}/rejected")
    return lines.groupBy(*files_of).agg(F.count_if(F.col("place") >= 0).alias("row_count")).select("export_id", "kind", "table_name", "row_count")


def file_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reports of all received files, written to a new folder."""
    return land_file_reports(read_table(spark, folder, "raw_exports"), new_output_folder(spark, "file-reports"))
