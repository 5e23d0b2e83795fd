"""Intermediate results stored in the shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from threading import Lock
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillbook.sources import files

# Used for the large tables that account for most of a job's write volume.
HIGH_COMPRESSION_CODEC = "zstd"

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_scope")
_local_root_lock = Lock()


def new_scratch_path(spark: SparkSession) -> str:
    """An unused path under `spark.checkpoint.dir`.

    Only a local session may leave that setting out. It then gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        with _local_root_lock:
            root = _get_local_root().name
    return f"{root.rstrip('/')}/tillbook-{sc.applicationId}/{uuid4().hex}"


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, bulky: bool = False
) -> DataFrame:
    """Write `rows` to a scratch Parquet table and return a DataFrame that reads it back.

    This truncates lineage like a checkpoint, but the result also supports column pruning and has
    accurate size statistics, so Spark can broadcast a small result and avoid a shuffle join.
    Pass `spark` to read it in another session, as a stream's session has adaptive execution disabled.
    Set `bulky` to use a higher-compression codec than the session default.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.mode("errorifexists").parquet(
        path, compression=HIGH_COMPRESSION_CODEC if bulky else None
    )
    _scoped_scratch_paths.get([]).append(path)
    return (spark or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and collect the given aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    return materialize(rows.observe(observation, *metric_columns)), observation.get


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch tables that `materialize` created inside the block."""
    created_paths: list[str] = []
    token = _scoped_scratch_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in created_paths:
            fs, hadoop_path = files.resolve_filesystem(spark, path)
            fs.delete(hadoop_path, True)


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


@cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tillbook-", ignore_cleanup_errors=True)
