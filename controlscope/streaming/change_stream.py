"""Change exceptions raised continuously as tickets reach the log.

All seven change rules look at one row at a time, so the stream needs no
state and no watermark: a ticket logged months after its request date is
judged exactly like an on-time one. The Parquet file sink and the query
checkpoint together make the appended exceptions exactly-once across
restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from controlscope.plans import changes
from controlscope.streaming.common import read_arrivals, run_to_completion


def exception_stream(tickets: DataFrame, cfg: changes.ChangeConfig = changes.ChangeConfig()) -> DataFrame:
    """Streaming (or batch) change exceptions for a ticket DataFrame."""
    return changes.exceptions(changes.prepare(tickets), cfg)


def start(spark: SparkSession, arrivals: str, sink: str, checkpoint: str,
          schema, files_per_trigger: int | None = None) -> StreamingQuery:
    """Start appending exceptions for tickets arriving in ``arrivals``."""
    tickets = read_arrivals(spark, arrivals, schema, files_per_trigger)
    return (
        exception_stream(tickets).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )


def run(spark: SparkSession, arrivals: str, sink: str, checkpoint: str, schema,
        files_per_trigger: int | None = None) -> DataFrame:
    """Process every ticket that has arrived; return the exception table."""
    run_to_completion(start(spark, arrivals, sink, checkpoint, schema, files_per_trigger))
    return spark.read.parquet(sink)
