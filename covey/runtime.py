"""Spark session setup, the shared working directory, and reliable checkpoints that survive executor loss."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from covey.limits import MAX_PARTITIONS, MIN_TASK_ROWS, TASK_ROWS

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every sort, aggregate and broadcast zeroes at least one memory page, which by default is up to 64 MB.
    "spark.buffer.pageSize": "2m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, and codegen over dozens of columns would exceed this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_FOLDER_LOCK = threading.Lock()

# Row counts of live checkpoints. Lets operators skip checkpointing a DataFrame their caller already materialized.
_CHECKPOINT_ROW_COUNTS: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()

# Staging directories written by the running operator. Only tracked inside @frees_stages, which cleans them up.
_STAGED_FOLDERS: ContextVar[list[str]] = ContextVar("staged_folders")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The operators also work in any other session."""
    builder = SparkSession.builder.appName("covey").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session without that setting falls back on a temporary folder.
    """
    context = spark.sparkContext
    with _FOLDER_LOCK:
        if context.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not configured_dir and not context.master.startswith("local"):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            context.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="covey-")
            )
        return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` in the shared directory, unless it is already materialized there."""
    return materialize_with_count(frame)[0]


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    materialized = (
        frame if frame in _CHECKPOINT_ROW_COUNTS else materialize_with_metrics(frame)[0]
    )
    return materialized, _CHECKPOINT_ROW_COUNTS[materialized]


def materialize_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``frame`` and evaluate ``aggregates`` over it in the same pass."""
    get_shared_folder(frame.sparkSession)
    return _save_with_metrics(frame, lambda observed: observed.checkpoint(), aggregates)


def stage(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the shared directory as Parquet and read it back.

    A checkpoint inherits the optimizer's size estimate, which is multiplied at every join. Long loops
    of self-joins call this instead, so that each iteration is planned from the actual size.
    """
    return stage_with_metrics(frame)[0]


def stage_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`stage`, but also evaluate ``aggregates`` over ``frame`` in the same pass."""
    spark = frame.sparkSession
    staging_dir = new_scratch_path(spark, "stage")
    _STAGED_FOLDERS.get([]).append(staging_dir)

    def write_and_reload(observed: DataFrame) -> DataFrame:
        observed.write.parquet(staging_dir)
        return spark.read.schema(frame.schema).parquet(staging_dir)

    return _save_with_metrics(frame, write_and_reload, aggregates)


def frees_stages(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorator: if the operator staged any tables, checkpoint its result and then delete only those tables."""

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        staging_dirs = []
        token = _STAGED_FOLDERS.set(staging_dirs)
        try:
            result = operator(*args, **kwargs)
        finally:
            _STAGED_FOLDERS.reset(token)
        if staging_dirs:
            result, _ = materialize_with_metrics(result)
        for staging_dir in staging_dirs:
            file_system, path = resolve_hadoop_path(result.sparkSession, staging_dir)
            file_system.delete(path, True)
        return result

    return wrapper


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for repeated reads within the block. Lost partitions are recomputed from the source."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _save_with_metrics(
    frame: DataFrame,
    save: Callable[[DataFrame], DataFrame],
    aggregates: Mapping[str, Column],
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    metric_exprs = {**aggregates, "n_rows": count("*")}
    saved = save(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        )
    )
    metrics = observation.get
    _CHECKPOINT_ROW_COUNTS[saved] = metrics["n_rows"]
    return saved, metrics


def rows_per_task(frame: DataFrame, n_rows: int) -> int:
    """Divide ``n_rows`` evenly across the cores, clamped to the minimum and maximum rows per task."""
    rows_per_core = math.ceil(
        n_rows / frame.sparkSession.sparkContext.defaultParallelism
    )
    return min(max(rows_per_core, MIN_TASK_ROWS.of(frame)), TASK_ROWS.of(frame))


def task_count(frame: DataFrame, n_rows: int) -> int:
    """Return the number of partitions to use for distance computations over ``n_rows`` rows."""
    return min(max(1, math.ceil(n_rows / rows_per_task(frame, n_rows))), MAX_PARTITIONS)


def rebalance_partitions(points: DataFrame, n_rows: int) -> DataFrame:
    """Repartition or coalesce checkpointed points to use the available cores, capped at :func:`task_count`."""
    max_partitions = task_count(points, n_rows)
    min_partitions = min(
        max_partitions, points.sparkSession.sparkContext.defaultParallelism
    )
    return (
        points.coalesce(max_partitions)
        if points.rdd.getNumPartitions() >= min_partitions
        else points.repartition(min_partitions, "id")
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on all ``items`` concurrently in a thread pool, and return the results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
