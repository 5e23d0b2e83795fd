"""Streaming jobs that process ERP responses."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.ledger import DAY_KEY, is_unposted
from tillbook.functions.pos import is_fee
from tillbook.functions.text import first_matching_label
from tillbook.operators import answers, tills
from tillbook.operators.answers import DOCUMENT_KINDS, REQUEST_KEY
from tillbook.operators.keyed import lookup_join, semi_join
from tillbook.plans.inbox import with_current_keys
from tillbook.settings import Settings
from tillbook.sources.books import Books, ChangeSet
from tillbook.sources.scratch import materialize
from tillbook.streaming.feeds import Feed
from tillbook.streaming.runner import StreamingUpsertTable, commit_batches

REQUEST_STATES = StreamingUpsertTable("request_states", REQUEST_KEY)


def track_requests(
    books: Books, replies: Feed, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each request's current effective response into `REQUEST_STATES`."""
    states_df = (
        answers.parse_responses(replies.read(books.spark))
        .dropDuplicates(["response_id"])
        .groupBy(*REQUEST_KEY)
        .agg(
            count("*").alias("attempts"),
            count_if(~col("succeeded")).alias("failures"),
            answers.effective_response().alias("answer"),
        )
        .select(
            *REQUEST_KEY,
            "attempts",
            "failures",
            first_matching_label(
                (col("answer.succeeded"), "posted"), otherwise="failed"
            ).alias("state"),
            col("answer.received_at").alias("answered_at"),
            "answer.doc_num",
            "answer.error",
        )
    )
    build_changes = partial(REQUEST_STATES.change, books)
    return commit_batches(states_df, books, "track_requests", build_changes, every)


def announce_closed_days(
    books: Books, replies: Feed, settings: Settings, every: str | None = None
) -> StreamingQuery:
    """Append a day key to `closed_days` in the batch where its last unposted transaction is accepted.

    The `acceptances` table stores only transactions required to close a day, so its size is bounded
    by the backlog.
    """
    required_df = materialize(get_required_transactions(books, settings))

    def build_changes(batch_df: DataFrame, batch_id: int) -> ChangeSet:
        incoming_df = with_current_keys(books, batch_df)
        matched_df = semi_join(
            books["acceptances"].unionByName(incoming_df), required_df, ["txn_key"]
        )
        first_accepted_at = F.min("accepted_at").alias("accepted_at")
        acceptances_df = materialize(
            matched_df.groupBy("txn_key").agg(first_accepted_at)
        )
        complete_days_df = compute_day_progress(required_df, acceptances_df).filter(
            "complete"
        )
        newly_closed_df = complete_days_df.join(
            books["closed_days"], DAY_KEY, "left_anti"
        )
        return ChangeSet(
            replace={"acceptances": acceptances_df},
            append={
                "closed_days": newly_closed_df.withColumn("batch_id", lit(batch_id))
            },
        )

    successes_df = (
        answers.parse_responses(replies.read(books.spark), *DOCUMENT_KINDS)
        .filter("succeeded")
        .select("txn_key", col("received_at").alias("accepted_at"))
    )
    return commit_batches(
        successes_df, books, "announce_closed_days", build_changes, every
    )


def get_required_transactions(books: Books, settings: Settings) -> DataFrame:
    """Return the (day key, transaction) pairs that must be posted before each day can be invoiced."""
    unposted_df = books["sales_ledger"].filter(is_unposted() & ~is_fee(settings))
    return (
        tills.with_day_key(unposted_df, books["store_map"])
        .select(*DAY_KEY, "txn_key")
        .distinct()
    )


def compute_day_progress(
    required_df: DataFrame, acceptances_df: DataFrame
) -> DataFrame:
    """Count required and accepted transactions per day key.

    Once all are accepted, the day is complete and `closed_at` is the latest acceptance time.
    """
    is_complete = count("accepted_at") == count("*")
    return (
        lookup_join(required_df, acceptances_df, ["txn_key"])
        .groupBy(*DAY_KEY)
        .agg(
            count("*").alias("awaited"),
            count("accepted_at").alias("accepted"),
            is_complete.alias("complete"),
            when(is_complete, F.max("accepted_at")).alias("closed_at"),
        )
    )
