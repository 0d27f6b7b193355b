"""SparkSession setup for the CLI, session config helpers and concurrent job execution."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.emberline.broadcastBytes"
ROWS_PER_TASK = "spark.emberline.rowsPerTask"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every Column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let Spark clean up checkpoints of intermediate results once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_session(values: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the SparkSession. The master and resources come from ``spark-submit`` or ``values``."""
    return (
        SparkSession.builder.appName("emberline")
        .config(map={**SESSION_DEFAULTS, **(values or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that can be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that one task may process before the skewed key is split."""
    return int(spark.conf.get(ROWS_PER_TASK, "1000000"))


def task_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, falling back to the default parallelism.

    Use this for expensive steps with small inputs, which Spark would otherwise coalesce into a single task.
    """
    return int(
        spark.conf.get(SHUFFLE_PARTITIONS, None)
        or spark.sparkContext.defaultParallelism
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so their Spark jobs can use idle cores, and return their results.

    All steps run to completion even if one fails. Their jobs inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
