"""Spark session configuration, plus checkpointing and staging of intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from subtally.sources.files import FileSystemClient

# Defaults, applied only if the session has not already set them.
_PREFERRED_SETTINGS = {
    # Microsecond timestamps carry min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Allow one sketch per day, or per month and market, before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Rows with the same key compress well, so a partition's size in bytes understates its skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    # An extra shuffle is always cheaper than a straggler task with a third of the rows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# These must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Without this, AQE cannot detect skew in shuffles with more than 2,000 partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    # Every micro-batch runs the same plans; the default 100-entry cache forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression doubles the calls needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_staged_paths: ContextVar[list[str]] = ContextVar("staged_in_block")


def build_session(app_name: str = "subtally") -> SparkSession:
    """Get or create a session. Master, memory and partitions come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply default settings and set the time zone to UTC, used for all day and month boundaries."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in _PREFERRED_SETTINGS.items():
        set_if_unset(spark, key, value)
    return spark


def set_if_unset(spark: SparkSession, key: str, value: str) -> None:
    """Set a runtime option unless the user or the cluster has already set it."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory without creating it."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint directory so it survives executor loss."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize a DataFrame like ``checkpoint``, but as Parquet.

    Downstream steps benefit from column pruning, and Spark plans their joins from the actual size.
    ``partition_by`` names a low-cardinality column, which moves to the end of the schema. Filters
    on it benefit from partition pruning.
    """
    if partition_by:
        # With one open writer per partition value, tasks do not need to sort before writing.
        set_if_unset(rows.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "8")
    path = new_scratch_path(rows.sparkSession, "staged")
    rows.write.parquet(path, partitionBy=partition_by)
    _staged_paths.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_staging(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that ``stage`` created inside this context."""
    created_paths: list[str] = []
    token = _staged_paths.set(created_paths)
    try:
        yield
    finally:
        _staged_paths.reset(token)
        for path in created_paths:
            FileSystemClient(spark).remove_folder(path)


def run_concurrently(spark: SparkSession, action: Callable, items: Sequence) -> list:
    """Run a Spark action on a few items concurrently, one thread each, to keep executors busy."""
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        # Wrap each call separately: threads must not share one set of Spark local properties.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="subtally-"))
    return sc.getCheckpointDir()
