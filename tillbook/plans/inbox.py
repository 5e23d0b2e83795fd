"""The inbox of active ERP responses, stored separately from the full response history.

A response enters the inbox when its file is first ingested. Recording consumes it: a single commit
removes it from the inbox and, if the request was accepted, removes that request from the outbox.
Only failures are retained, flagged as recorded, while their request is open. Both tables therefore
stay proportional to the in-flight work.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit

from tillbook.operators import answers, outbox
from tillbook.operators.keyed import anti_join, with_match_flag, semi_join
from tillbook.operators.stems import filter_by_key_prefix
from tillbook.sources.arrivals import read_incremental
from tillbook.sources.books import Books, ChangeSet
from tillbook.sources.scratch import materialize


@dataclass(frozen=True)
class Inbox:
    """The active responses (`standing`) that determine outbox state, and their source `files`."""

    standing: DataFrame
    files: DataFrame

    def open(self, *doc_kinds: str) -> DataFrame:
        """Return the unrecorded responses of the given document kinds."""
        return self.standing.filter(~col("recorded") & col("doc_kind").isin(*doc_kinds))

    def using_up(self, books: Books, consumed: DataFrame) -> ChangeSet:
        """Return the changes that must be part of the commit recording the `consumed` responses."""
        open_requests = outbox.drop_accepted_requests(books["outbox"], consumed)
        if books.folders("outbox"):
            open_requests = materialize(open_requests)
        request_key = answers.request_key_columns()
        response_key = {**request_key, "response_id": col("response_id")}
        flagged = with_match_flag(
            self.standing, consumed.withColumns(request_key), response_key, "used"
        )
        flagged = with_match_flag(
            flagged, open_requests.withColumns(request_key), request_key, "awaited"
        )
        keyed_responses = answers.filter_keyed_responses(
            flagged.withColumn("recorded", expr("recorded OR used"))
        )
        tables = {
            "reply_inbox": keyed_responses.filter("awaited OR NOT recorded"),
            "reply_files": self.files,
        }
        if books.folders("outbox"):
            tables["outbox"] = open_requests
        return ChangeSet(
            tables,
            {
                "recorded_replies": answers.build_recorded_responses(
                    consumed, books["outbox"]
                )
            },
        )


def read_inbox(books: Books) -> Inbox:
    """Return the stored inbox plus new responses, read incrementally so no file is read twice."""
    processed_files = books["reply_files"] if books.folders("reply_files") else None
    new_responses, files = read_incremental(books, "erp_responses", processed_files)
    if new_responses is None:
        return Inbox(books["reply_inbox"], files)
    stored = books["reply_inbox"]
    new_responses = with_current_keys(books, new_responses)
    if books.folders("recorded_replies"):
        recorded = get_related_recorded_responses(books, new_responses)
        if processed_files is None:
            stored = _rebuild_outstanding_failures(
                new_responses, recorded, books["outbox"]
            )
        new_responses = materialize(
            answers.get_unrecorded_responses(new_responses, recorded)
        )
    return Inbox(
        stored.unionByName(new_responses.withColumn("recorded", lit(False))), files
    )


def get_related_recorded_responses(books: Books, df: DataFrame) -> DataFrame:
    """Return the recorded responses to the requests in `df`, pruning by key prefix if possible.

    The result may also include responses to other requests.
    """
    if (
        not books.folders("recorded_replies")
        or "recorded_replies" in books.plain_tables()
    ):
        return books["recorded_replies"]
    prefixes = df.select(answers.request_key_prefix().alias("stem"))
    return filter_by_key_prefix(books["recorded_replies"], prefixes)


def with_current_keys(books: Books, responses: DataFrame) -> DataFrame:
    """Apply key aliases so that responses carry their transactions' current keys.

    An old key that a later request has reused belongs to that request and is not remapped.
    """
    if not books.folders("key_aliases"):
        return responses
    keys_in_use = books["outbox"].selectExpr("txn_key AS old_key")
    aliases = anti_join(books["key_aliases"], keys_in_use, ["old_key"])
    return answers.apply_key_aliases(responses, aliases)


def _rebuild_outstanding_failures(
    responses: DataFrame, recorded: DataFrame, requests: DataFrame
) -> DataFrame:
    """Rebuild the inbox contents for datasets that recorded responses before they had an inbox."""
    failures = semi_join(recorded.filter(isnull("doc_entry")), requests, ["txn_key"])
    return semi_join(responses, failures, ["response_id"]).withColumn(
        "recorded", lit(True)
    )
