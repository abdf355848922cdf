"""Continuous ingest of export files as they arrive.

Each micro-batch of files is parsed, checked and landed through the same
ledger as the batch ingest. The run id is made of the stream's own id, kept
in its checkpoint, and the batch id: a batch replayed
after a crash overwrites its own run folder, and files already in the
ledger are skipped, so every file is reported and landed exactly once.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from controlscope.sources import csv_exports
from controlscope.streaming.common import read_arrivals, run_to_completion


def start(spark: SparkSession, arrivals: str, base: str, checkpoint: str, schema,
          files_per_trigger: int | None = None) -> StreamingQuery:
    files = read_arrivals(spark, arrivals, schema, files_per_trigger)

    def land(batch: DataFrame, batch_id: int) -> None:
        stream = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        csv_exports.land_exports(csv_exports.parse_files(batch), base, run_id=f"{stream}-{batch_id}")

    return (
        files.writeStream.foreachBatch(land)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run(spark: SparkSession, arrivals: str, base: str, checkpoint: str, schema,
        files_per_trigger: int | None = None) -> DataFrame:
    """Ingest every file that has arrived; return the per-file report."""
    run_to_completion(start(spark, arrivals, base, checkpoint, schema, files_per_trigger))
    return spark.read.parquet(f"{base}/ledger").select(*csv_exports.REPORT_COLUMNS)
