"""Watching the change log for people who implement unusually many changes in a
day.

A ticket may be logged months after the day it belongs to, and then it changes
what was usual for the four weeks after that day. So no watermark closes a day.
The stream only counts: every micro-batch stores what it adds to each person and
day, under its own number, so a batch that runs again replaces what it had
written. Bursts are judged on the sum of what is stored, which is small next to
the log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from controlscope.functions.dates import add_timestamps
from controlscope.functions.text import norm
from controlscope.plans import sql_parts
from controlscope.sources.tables import read_existing
from controlscope.streaming.common import read_arrivals, run_to_completion

COUNTS = "person string, day date, changes bigint, emergencies bigint, batch int"


@dataclass(frozen=True)
class BurstConfig:
    """A burst has at least ``min_changes`` in a day, and more than ``factor``
    times the daily average of the ``days`` before."""

    min_changes: int = 4
    factor: int = 3
    days: int = 28


def daily_changes(tickets: DataFrame) -> DataFrame:
    """Changes and emergencies by the person who implemented them, and day."""
    dated = add_timestamps(tickets, {"_ts": "implementation_date"}).select(
        norm("implemented_by").alias("person"), F.col("_ts").cast("date").alias("day"), (norm("is_emergency") == "yes").alias("_emergency"))
    return dated.where("day is not null and person not in ('', 'n/a')").groupBy("person", "day").agg(F.count("*").alias("changes"), F.count_if("_emergency").alias("emergencies"))


def bursts(counts: DataFrame, cfg: BurstConfig = BurstConfig()) -> DataFrame:
    """Bursts in counts that may come in several parts for a person and day.
    A window covers the days of one person."""
    total = counts.groupBy("person", "day").agg(F.sum("changes").alias("changes"), F.sum("emergencies").alias("emergencies"))
    before = Window.partitionBy("person").orderBy(F.unix_date("day")).rangeBetween(-cfg.days, -1)
    usual = total.withColumn(f"previous_{cfg.days}_days", F.coalesce(F.sum("changes").over(before), F.lit(0)))
    return usual.where((F.col("changes") >= cfg.min_changes) & (cfg.days * F.col("changes") > cfg.factor * F.col(f"previous_{cfg.days}_days"))).select(
        "person", "day", "changes", f"previous_{cfg.days}_days", "emergencies")


def start(spark: SparkSession, arrivals: str, sink: str, checkpoint: str, schema, files_per_trigger: int | None = None) -> StreamingQuery:
    """Start storing the counts of tickets that arrive in ``arrivals``."""
    def store(tickets: DataFrame, batch: int) -> None:
        daily_changes(tickets).write.mode("overwrite").parquet(f"{sink}/batch={batch}")

    tickets = read_arrivals(spark, arrivals, schema, files_per_trigger)
    return tickets.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def run(spark: SparkSession, arrivals: str, sink: str, checkpoint: str, schema, files_per_trigger: int | None = None, cfg: BurstConfig = BurstConfig()) -> DataFrame:
    """Count every ticket that has arrived; return the bursts as of now."""
    run_to_completion(start(spark, arrivals, sink, checkpoint, schema, files_per_trigger))
    counts = read_existing(spark, sink)
    return bursts(counts if counts is not None else spark.createDataFrame([], COUNTS), cfg)


# DuckDB statement of the bursts of a whole log, used as a check in the tests.
BURSTS_SQL = f"""WITH t AS (
  SELECT {sql_parts.norm('implemented_by')} AS person, CAST({sql_parts.ts('implementation_date')} AS DATE) AS day, {sql_parts.norm('is_emergency')} = 'yes' AS urgent FROM change_log),
d AS (SELECT person, day, count(*) AS changes, count(*) FILTER (WHERE urgent) AS emergencies FROM t WHERE day IS NOT NULL AND person NOT IN ('', 'n/a') GROUP BY ALL),
u AS (SELECT d.*, (SELECT coalesce(sum(b.changes), 0) FROM d b WHERE b.person = d.person AND b.day BETWEEN d.day - 28 AND d.day - 1) AS previous_28_days FROM d)
SELECT person, day, changes, previous_28_days, emergencies FROM u WHERE changes >= 4 AND 28 * changes > 3 * previous_28_days"""
