"""Session-level helpers: where lineage-cutting checkpoints and job outputs go.

Checkpoints and landed tables must live in storage every executor can reach.
The cluster names that folder in ``spark.checkpoint.dir``; jobs read it from
the session and never invent a machine-local folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
# Jobs that run at the same time.
TOGETHER = 4


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Uses the folder already set on the SparkContext, else the
    ``spark.checkpoint.dir`` setting. Raises when neither is configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_output_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/runs/{name}-{uuid.uuid4().hex}"


def run_together(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Results of independent jobs, in their order. A few run at the same time,
    so that one takes the task slots which the last tasks, the commits and the
    planning of another leave idle. The first failure is raised."""
    with ThreadPoolExecutor(TOGETHER) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        try:
            return [job.result() for job in running]
        except BaseException:
            pool.shutdown(cancel_futures=True)
            raise
