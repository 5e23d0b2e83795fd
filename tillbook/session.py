"""Spark session configuration for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_CONFIG = {
    # Joins rely on adaptive query execution to split skewed partitions and broadcast small tables.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A backlog is small in bytes but expensive to render and validate, so avoid coalescing it into
    # a single partition.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Every sort and aggregation in a task first zeroes a memory page, up to 64 MB by default. With
    # this smaller page size a task can still address 16 GB.
    "spark.buffer.pageSize": "2m",
    # Jobs have dozens of stages, which streams and loops repeat; cache the generated code so that
    # each stage is compiled only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    # Spark regenerates the plan description after every stage, and it is never displayed here.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(config: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and paths come from spark-submit or `config`."""
    builder = SparkSession.builder.appName("tillbook")
    return builder.config(map={**SESSION_CONFIG, **(config or {})}).getOrCreate()
