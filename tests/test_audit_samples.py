import datetime as dt

import pytest

from controlscope.operators.ranking import running_total
from controlscope.streaming import burst_stream
from helpers import  CHANGE_COLS, CHANGE_DEFAULTS, table
from pyspark.sql import functions as F


def test_running_total_over_many_partitions(spark):
    df = spark.range(1000).select(F.col("id"), (F.col("id") % 7).alias("n")).repartition(9)
    total, want = 0, {}
    for i in range(1000):
        total += i % 7
        want[i] = total
    assert {r.id: r.t for r in running_total(df, [F.col("id").asc()], "n", "t").collect()} == want


def test_late_tickets_add_and_cancel_bursts(spark, scratch):
    # Made-up tickets. First four changes of ann on one day are a burst; then
    # late tickets show that she had been as busy for weeks, and bo gets one.
    def tickets(who, day, n):
        return [dict(implemented_by=who, implementation_date=day, is_emergency="Yes" if k == 0 else "No") for k in range(n)]

    first = table(spark, CHANGE_COLS, tickets("Ann ", "2026-03-20", 4) + tickets("bo", "2026-03-20", 3) + tickets("n/a", "2026-03-20", 9), CHANGE_DEFAULTS)
    late = table(spark, CHANGE_COLS, tickets("ann", "2026-03-01", 38) + tickets("BO", "2026-03-20", 1) + tickets("bo", "tbd", 9), CHANGE_DEFAULTS)
    arrivals, sink, checkpoint = (f"{scratch}/{name}" for name in ("in", "out", "checkpoint"))
    day = dt.date(2026, 3, 20)
    first.write.parquet(arrivals)
    assert [tuple(r) for r in burst_stream.run(spark, arrivals, sink, checkpoint, first.schema).collect()] == [("ann", day, 4, 0, 1)]
    late.write.mode("append").parquet(arrivals)
    found = {tuple(r) for r in burst_stream.run(spark, arrivals, sink, checkpoint, first.schema, 1).collect()}
    assert found == {("ann", dt.date(2026, 3, 1), 38, 0, 1), ("bo", day, 4, 0, 2)}
