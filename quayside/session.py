"""Spark session setup and helpers for shared storage, checkpoints and concurrent actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_ACTIONS = 12
BATCH_BYTES = 1 << 20

_setting_lock = threading.Lock()


def get_session(app_name: str = "quayside") -> SparkSession:
    """Get or create the CLI's SparkSession. Master, memory and parallelism come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


@contextmanager
def session_setting(spark: SparkSession, name: str, value: int | str) -> Iterator[None]:
    """Temporarily override a Spark tuning config. With concurrent callers, the one that changed it restores it."""
    with _setting_lock:
        original = spark.conf.get(name)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if original != str(value):
            with _setting_lock:
                spark.conf.set(name, original)


def with_setting(df: DataFrame, name: str, value: int | str) -> DataFrame:
    """Return the DataFrame bound to a cloned session with one config override, isolated from concurrent jobs."""
    spark = df.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    df.createTempView(view_name)
    try:
        # Unlike `newSession`, cloning preserves temp views and runtime configs, such as storage credentials.
        cloned_session = SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        )
        cloned_session.conf.set(name, value)
        return cloned_session.table(view_name)
    finally:
        spark.catalog.dropTempView(view_name)


def limit_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to about `BATCH_BYTES`, for rows as large as whole files."""
    return session_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES
    )


def advisory_partition_bytes(spark: SparkSession) -> int:
    """Return the session's advisory shuffle partition size in bytes."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by `spark.checkpoint.dir`.

    Only a local session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="quayside-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique working path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
