from pyspark.sql import functions as F

from controlscope.plans import access, changes
from controlscope.streaming import change_stream
from helpers import  CHANGE_COLS, CHANGE_DEFAULTS, table


def _same(a, b):
    a = a.select(*b.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_change_stream_equals_batch_with_late_rows(spark, scratch):
    rows = [dict(row_id=i, change_id=f"CHG-{i}", approved_by=None if i % 4 == 0 else "bob",
                 tested=["Yes", "No"][i % 2], request_date=f"2026-0{1 + i % 5}-01") for i in range(1, 41)]
    df = table(spark, CHANGE_COLS, rows, CHANGE_DEFAULTS)
    arrivals, sink, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    df.where("row_id % 2 = 0").coalesce(1).write.parquet(arrivals, mode="append")
    change_stream.run(spark, arrivals, sink, ckpt, df.schema, 1)
    df.where("row_id % 2 = 1").coalesce(1).write.parquet(arrivals, mode="append")
    got = change_stream.run(spark, arrivals, sink, ckpt, df.schema, 1)
    assert _same(got, changes.exceptions(changes.prepare(df)))
