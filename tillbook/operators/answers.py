"""Resolution of ERP responses into one effective result per request."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    lit,
    nvl2,
    struct,
    when,
    xxhash64,
)

from tillbook.functions.ledger import (
    DAY_KEY,
    FAILED_DOC_NUM,
    error_message,
    is_posted,
    is_unposted,
)
from tillbook.functions.money import null_to_zero
from tillbook.functions.text import first_matching_label
from tillbook.operators.keyed import first_row_per_key, with_match_flag, lookup_join
from tillbook.operators.stems import txn_key_prefix
from tillbook.sources.erp import read_replies

# DOCUMENT_KINDS are requested per transaction; DAY_KINDS are requested per day key.
DOCUMENT_KINDS = ("delivery", "return")
DAY_KINDS = ("invoice", "credit_note", "payment")

REQUEST_KEY = ["request_kind", "request_key"]


def request_key_columns() -> dict[str, Column]:
    """Return the columns that identify the request for a response or outbox row.

    A delivery and a return for the same transaction share a request key.
    """
    is_per_transaction = col("doc_kind").isin(*DOCUMENT_KINDS)
    separator = lit("|")
    day_key = concat(
        "card_code",
        separator,
        col("business_date").cast("string"),
        separator,
        "trans_type",
    )
    return {
        "request_kind": when(is_per_transaction, "document").otherwise(col("doc_kind")),
        "request_key": when(is_per_transaction, col("txn_key")).otherwise(day_key),
    }


def request_key_prefix() -> Column:
    """Return the lookup key into request history: the txn_key prefix or the business date hash."""
    is_per_transaction = col("doc_kind").isin(*DOCUMENT_KINDS)
    return when(is_per_transaction, txn_key_prefix()).otherwise(
        xxhash64("business_date")
    )


def apply_key_aliases(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace each txn_key that matches an old_key with its new_key, emitting one row per match."""
    joined = lookup_join(df, aliases, {"old_key": col("txn_key")})
    return joined.withColumn("txn_key", coalesce("new_key", "txn_key")).drop("new_key")


def filter_keyed_responses(erp_responses: DataFrame, *kinds: str) -> DataFrame:
    """Add the request key to responses of `kinds` (default: all), dropping rows with a null key."""
    responses = erp_responses.filter(
        col("doc_kind").isin(*(kinds or DOCUMENT_KINDS + DAY_KINDS))
    )
    return responses.withColumns(request_key_columns()).filter(isnotnull("request_key"))


def parse_responses(erp_responses: DataFrame, *kinds: str) -> DataFrame:
    """Parse the responses selected by `filter_keyed_responses`."""
    return read_replies(filter_keyed_responses(erp_responses, *kinds))


def effective_response() -> Column:
    """Aggregate responses to a struct of the earliest success, or else the latest failure."""
    outcome_cols = ["succeeded", "timed_out", "doc_num", "doc_entry", "error"]
    response = struct("received_at", "response_id", *outcome_cols)
    return coalesce(F.min(when(col("succeeded"), response)), F.max(response))


def get_request_results(erp_responses: DataFrame) -> DataFrame:
    """Return the effective response (`answer`) and number of `attempts` per request of any kind."""
    return _aggregate_responses(parse_responses(erp_responses), REQUEST_KEY)


def get_document_results(erp_responses: DataFrame) -> DataFrame:
    """Return the effective delivery or return response (`answer`) and `attempts` per txn_key."""
    return _aggregate_responses(
        parse_responses(erp_responses, *DOCUMENT_KINDS), ["txn_key"]
    )


def get_daily_results(erp_responses: DataFrame, *kinds: str) -> DataFrame:
    """Return the effective response (`answer`) and `attempts` per day key and kind in `kinds`."""
    return _aggregate_responses(
        parse_responses(erp_responses, *kinds), [*DAY_KEY, "doc_kind"]
    )


def get_unrecorded_responses(
    erp_responses: DataFrame, recorded: DataFrame
) -> DataFrame:
    """Return the responses that are neither in `recorded` nor duplicates of a recorded response.

    A duplicate reports the same delivery or return again, or refers to a daily request that has
    already been accepted.
    """
    response_key = [*REQUEST_KEY, "response_id"]
    document_key = [*REQUEST_KEY, "doc_kind", "doc_entry"]
    keyed_recorded = recorded.withColumns(request_key_columns())
    accepted_days = keyed_recorded.filter(
        col("doc_kind").isin(*DAY_KINDS) & isnotnull("doc_entry")
    )
    unrecorded = parse_responses(erp_responses)
    for existing, join_key in (
        (keyed_recorded, response_key),
        (keyed_recorded, document_key),
        (accepted_days, REQUEST_KEY),
    ):
        unrecorded = lookup_join(
            unrecorded, existing.select(*join_key), join_key, "left_anti"
        )
    keyed_responses = erp_responses.withColumns(request_key_columns())
    return lookup_join(
        keyed_responses, unrecorded.select(*response_key), response_key, "left_semi"
    ).drop(*REQUEST_KEY)


def build_recorded_responses(erp_responses: DataFrame, outbox: DataFrame) -> DataFrame:
    """Return parsed responses with their key prefix (`stem`) and request send count (`sendings`).

    A transaction may get more documents later, so a recorded response must not be applied again.
    """
    outbox_by_request = outbox.withColumns(request_key_columns()).groupBy(*REQUEST_KEY)
    send_counts = outbox_by_request.agg(F.max("attempt").alias("sendings"))
    responses = parse_responses(erp_responses).withColumn("stem", request_key_prefix())
    return lookup_join(responses, send_counts, REQUEST_KEY)


def get_lines_with_results(
    ledger: DataFrame,
    erp_responses: DataFrame,
    outbox: DataFrame,
    max_legacy_id: int | None,
) -> DataFrame:
    """Return the lines from `with_posting_results` that have a result."""
    return with_posting_results(ledger, erp_responses, outbox, max_legacy_id).filter(
        isnotnull("succeeded")
    )


def with_posting_results(
    ledger: DataFrame,
    erp_responses: DataFrame,
    outbox: DataFrame,
    max_legacy_id: int | None,
) -> DataFrame:
    """Return unposted lines with the document ids and `message` from their effective response.

    `succeeded` is null for lines without a response. A response applies only to lines sent by the
    time it was received: those covered by outbox requests, and those up to `max_legacy_id`, which
    predate the first load and may have been sent outside the outbox. `max_legacy_id` is None if
    nothing has ever been loaded.
    """
    results = get_document_results(erp_responses)
    lines = lookup_join(ledger.filter(is_unposted()), results, ["txn_key"])
    if max_legacy_id is not None:
        last_sent_ids = (
            lookup_join(outbox, results, ["txn_key"], "inner")
            .filter(col("queued_at") <= col("answer.received_at"))
            .groupBy("txn_key")
            .agg(F.max("last_ledger_id").alias("last_sent"))
        )
        was_sent = col("ledger_id") <= greatest("last_sent", lit(max_legacy_id))
        line_response = when(was_sent, col("answer"))
        lines = (
            lookup_join(lines, last_sent_ids, ["txn_key"])
            .withColumn("answer", line_response)
            .drop("last_sent")
        )
    return lines.withColumns(
        {
            "succeeded": col("answer.succeeded"),
            "doc_num": nvl2(
                "answer", coalesce("answer.doc_num", lit(FAILED_DOC_NUM)), "doc_num"
            ),
            "doc_entry": coalesce("answer.doc_entry", "doc_entry"),
            "message": error_message("rejected", "answer.error"),
        }
    ).drop("answer", "attempts")


def plan_unfinished_transactions(
    ledger: DataFrame, errors: DataFrame, erp_responses: DataFrame, recorded: DataFrame
) -> DataFrame:
    """Choose an `action` to complete each transaction with unposted lines without double posting.

    record: the ERP accepted it. hold: it is already quarantined. quarantine: all its responses are
    failures. review: it is partly posted, but no response, including those in `recorded`, confirms
    that. send: none of the above applies.
    """
    transactions = (
        ledger.groupBy("txn_key")
        .agg(
            count_if(is_unposted()).alias("unposted_lines"),
            bool_or(is_posted()).alias("partly_posted"),
        )
        .filter(col("unposted_lines") > 0)
        .join(get_document_results(erp_responses), "txn_key", "left")
    )
    action = first_matching_label(
        (col("answer.succeeded"), "record"),
        (col("quarantined"), "hold"),
        (isnotnull("answer"), "quarantine"),
        (col("partly_posted") & ~col("explained"), "review"),
        otherwise="send",
    )
    recorded_documents = recorded.filter(isnotnull("doc_entry"))
    transactions = with_match_flag(
        transactions, recorded_documents, ["txn_key"], "explained"
    )
    return with_match_flag(transactions, errors, ["txn_key"], "quarantined").select(
        "txn_key",
        "unposted_lines",
        null_to_zero("attempts").alias("attempts"),
        action.alias("action"),
        "answer.doc_num",
        "answer.doc_entry",
    )


def double_postings(erp_responses: DataFrame) -> DataFrame:
    """Return each ERP document after the first for a request, with the doc_num of the original."""
    order_cols = ["received_at", "response_id"]
    successes = parse_responses(erp_responses).filter("succeeded")
    documents = first_row_per_key(
        successes, [*REQUEST_KEY, "doc_kind", "doc_entry"], order_cols
    )
    originals = (
        documents.groupBy(*REQUEST_KEY)
        .agg(
            F.min(struct(*order_cols, "doc_num")).alias("kept"),
            count("*").alias("documents"),
        )
        .filter(col("documents") > 1)
    )
    return (
        lookup_join(documents, originals, REQUEST_KEY, "inner")
        .filter(col("response_id") != col("kept.response_id"))
        .select(
            "response_id",
            "doc_kind",
            "txn_key",
            *DAY_KEY,
            "doc_entry",
            "doc_num",
            col("kept.doc_num").alias("kept_doc_num"),
        )
    )


def _aggregate_responses(responses: DataFrame, keys: list[str]) -> DataFrame:
    return responses.groupBy(*keys).agg(
        effective_response().alias("answer"),
        count_distinct("response_id").alias("attempts"),
    )
