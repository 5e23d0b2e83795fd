"""Helpers shared by all jobs: counters, run log commits, outbox appends and archiving."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from tillbook.functions.dates import run_time
from tillbook.functions.ledger import LINE_KEY, is_unposted
from tillbook.functions.text import as_column
from tillbook.operators import outbox
from tillbook.operators.sieve import sparse_lookup_join
from tillbook.plans.inbox import Inbox, read_inbox, get_related_recorded_responses
from tillbook.settings import Settings
from tillbook.sources.books import Books, ChangeSet, Tables
from tillbook.sources.scratch import run_concurrently


def counter_increments(
    stage: str, df: DataFrame, outcome: Column | str, weight_col: str | None = None
) -> DataFrame:
    """Return one increment per row for its `outcome` counter: the `weight_col` value, or 1."""
    return df.select(
        lit(stage).alias("stage"),
        as_column(outcome).alias("outcome"),
        (col(weight_col) if weight_col else lit(1)).cast("bigint").alias("total"),
    )


def zero_counters(
    spark: SparkSession, outcomes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return a zero counter per stage and outcome, so that outcomes with no rows are reported."""
    pairs = [
        struct(lit(stage), lit(name)) for stage in outcomes for name in outcomes[stage]
    ]
    return spark.range(1, numPartitions=1).select(
        inline(array(*pairs)).alias("stage", "outcome"),
        lit(0).cast("bigint").alias("total"),
    )


def counters_from_totals(
    spark: SparkSession, stage: str, totals: Mapping[str, int]
) -> DataFrame:
    """Build counter rows from precomputed totals."""
    pairs = [
        struct(lit(name), lit(total).cast("bigint")) for name, total in totals.items()
    ]
    return spark.range(1, numPartitions=1).select(
        lit(stage).alias("stage"), inline(array(*pairs)).alias("outcome", "total")
    )


def aggregate_counters(counters: Sequence[DataFrame]) -> DataFrame:
    """Sum counter increments by stage and outcome."""
    increments = reduce(DataFrame.unionByName, counters)
    return increments.groupBy("stage", "outcome").agg(F.sum("total").alias("total"))


def finish(
    books: Books,
    job: str,
    settings: Settings,
    counters: Sequence[DataFrame],
    replace: Tables | None = None,
    append: Tables | None = None,
    along: ChangeSet = ChangeSet(),
) -> None:
    """Commit a job's changes, any extra changes in `along`, and its run_log counters together."""
    run_log = aggregate_counters(counters).withColumns(
        {"job": lit(job), "run_at": run_time(settings)}
    )
    books.commit(
        *along.plus(ChangeSet(replace, {**(append or {}), "run_log": run_log}))
    )


def build_outbox_appends(
    books: Books, requests: DataFrame, settings: Settings, inbox: Inbox | None = None
) -> DataFrame:
    """Build the outbox rows that enqueue `requests` without creating duplicates."""
    if not books.folders("outbox") and not books.folders("recorded_replies"):
        return outbox.build_first_attempts(requests, books["outbox"], settings)
    replies, recorded = run_concurrently(
        books.spark,
        lambda: (inbox or read_inbox(books)).standing,
        lambda: get_related_recorded_responses(
            books, outbox.to_outbox_rows(requests, books["outbox"])
        ),
    )
    return outbox.build_next_attempts(
        requests, books["outbox"], replies, recorded, settings
    )


def split_settled_lines(
    ledger: DataFrame, errors: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split settled (not unposted) lines into those kept live by a stale error and completed ones.

    Routine jobs move the completed lines to the archive, so that later runs do not rewrite them.
    """
    settled = ledger.filter(~is_unposted())
    error_keys = errors.select(*LINE_KEY)
    retained = sparse_lookup_join(settled, error_keys, LINE_KEY, "left_semi")
    return retained, sparse_lookup_join(settled, error_keys, LINE_KEY, "left_anti")
