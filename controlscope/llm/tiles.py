"""Comparing the rows of groups with each other, whatever a group's size.

Groups are dealt to tasks by key. A group too large for one step is cut into
chunks, and every two chunks meet in a task of their own, so neither memory nor
the longest task grows with the group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def by_task(members: DataFrame, member: str, group: str, chunks: str, run: Callable, schema: str) -> DataFrame:
    """Apply ``run`` to the rows of each group, cut into as many chunks as column
    ``chunks`` says; ``member`` tells the rows of a group apart. Rows reach
    ``run`` sorted by ``task``, with a ``side``: of one task's rows, those are to
    be compared whose ``side`` is 0 or differs."""
    chunk = F.pmod(F.xxhash64(member), F.col(chunks))
    other = F.col("__other")
    return (
        members.withColumn("__other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(chunks) - 1)))
        .withColumn("task", F.xxhash64(group, F.least(chunk, other), F.greatest(chunk, other)))
        .withColumn("side", F.when(chunk == other, 0).when(chunk < other, 1).otherwise(2))
        .drop("__other", chunks, group)
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(run, schema)
    )


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``task``, in tables that never cut the rows of a task."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        tasks = batch["task"].to_numpy()
        cut = int((tasks == tasks[-1]).argmax())
        if not cut and (not held or held[-1]["task"][-1].as_py() == tasks[0]):
            held.append(batch)
        else:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
            held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
