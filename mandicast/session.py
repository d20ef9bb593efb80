"""SparkSession setup, the shared checkpoint directory, and execution helpers."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, struct, to_json

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Rows are small but expensive to process, so even a modest shuffle should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The gold build generates more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# In local mode, listing files on the driver is faster than launching a task per directory.
LOCAL_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "10000"}

# Below this many input bytes per core, a file scan has too few splits to keep the cores busy.
REPARTITION_BYTES_PER_CORE = 2 * 2**20
MIN_TASK_BYTES = 64 * 2**10

LARGEST_BROADCAST_BYTES = 64 * 2**20

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 2**20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. Omit ``master`` when using spark-submit."""
    settings = {**SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("mandicast").config(map=settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local(spark):
        for name, value in LOCAL_SETTINGS.items():
            spark.conf.set(name, settings.get(name, value))
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="mandicast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def observed(
    rows: DataFrame, write: Callable[[DataFrame], T], **metrics: Column
) -> tuple[T, dict]:
    """Call ``write`` on ``rows`` and return its result with the observed metrics, without running an extra job."""
    observation = Observation()
    write_result = write(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return write_result, observation.get


def measured(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Checkpoint ``rows`` and return the result with the metrics observed while checkpointing."""
    return observed(rows, checkpointed, **metrics)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and add a broadcast hint only if the measured size is within the threshold.

    Otherwise, Spark learns the actual size only after it starts shuffling the other side of the join, and may
    broadcast based on a bad estimate. Larger inputs therefore get a sort-merge hint, as that join can spill.
    """
    return counted_for_join(rows)[0]


def counted_for_join(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the checkpointed DataFrame with a join hint (see ``broadcast_if_small``) and its row count."""
    rows, metrics = measured(
        rows, rows_in=count("*"), bytes_in=F.sum(octet_length(to_json(struct("*"))))
    )
    return (
        rows.hint(
            "broadcast"
            if (metrics["bytes_in"] or 0) <= LARGEST_BROADCAST_BYTES
            else "merge"
        ),
        metrics["rows_in"],
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, derived from file sizes without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across the cores before expensive parsing; return a large one unchanged.

    The first column is the partitioning key, so it must be unique per row, such as an ID.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows)
    num_partitions = min(cores, size_bytes // MIN_TASK_BYTES)
    if num_partitions < 2 or size_bytes >= cores * REPARTITION_BYTES_PER_CORE:
        return rows
    return rows.repartition(num_partitions, rows.columns[0])


def limit_arrow_batch_bytes(rows: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size in bytes, unless already configured, and return ``rows`` unchanged.

    Spark's default batch of 10,000 rows is too large when each row holds a whole file or page.
    """
    conf = rows.sparkSession.conf
    if conf.get(ARROW_BATCH_SETTING, None) is None:
        conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    return rows


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in argument order."""

    def run(action: Callable[[], T]) -> T:
        return action()

    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run), action)
            for action in actions
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))
