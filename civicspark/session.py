"""Spark session configuration, shared scratch storage and checkpointing."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Unlike the legacy INT96 encoding, TIMESTAMP_MICROS supports min/max statistics.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams checkpoint in every micro-batch, so the files would accumulate without cleanup.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A rebuild has more stages than the default codegen cache holds, and artifact isolation
    # would make every stream recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM won't JIT-compile larger methods, which is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_MODE_SETTINGS = {
    # Listing a few years of local daily partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Writing many small daily partitions has per-file overhead, so spread it across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # With so few tasks, a skewed daily partition is worth splitting well below the default 64 MB.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

_folder_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Leave ``master`` unset under ``spark-submit``."""
    merged_settings = _SESSION_SETTINGS | dict(settings or {})
    builder = SparkSession.builder.appName("civicspark").config(map=merged_settings)
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC, which this library uses for all dates and hours.

    In local mode, also apply tuning defaults for any settings the caller has not set.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if _is_local_mode(spark):
        partitions = str(2 * spark.sparkContext.defaultParallelism)
        set_default_configs(
            spark, _LOCAL_MODE_SETTINGS | {"spark.sql.shuffle.partitions": partitions}
        )
    return spark


def set_default_configs(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting unless it is already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    A single-machine session without the setting gets a temporary folder that lasts as long as
    the process. A cluster has to name one, because no local folder outlives its executor.
    """
    sc = spark.sparkContext
    with _folder_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if not _is_local_mode(spark):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder on shared storage"
                )
            folder = tempfile.mkdtemp(prefix="civicspark-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a frame now and keep it on shared storage, for a result that is read repeatedly."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently to make use of otherwise idle cores.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
