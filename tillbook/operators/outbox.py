"""Build JSON requests for the ERP and queue them idempotently in the outbox."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    nvl2,
    sha2,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from tillbook.functions.dates import run_time
from tillbook.functions.ledger import LINE_ORDER, duty_label, first_line
from tillbook.functions.money import AMOUNT_TYPE, TOTAL_TYPE, array_sum, null_to_zero
from tillbook.functions.text import as_column, first_matching_label
from tillbook.operators import answers, invoices, payments
from tillbook.operators.answers import REQUEST_KEY
from tillbook.operators.invoices import GROUP_KEY
from tillbook.operators.keyed import anti_join, first_row_per_key, lookup_join
from tillbook.operators.ordered import with_range_partition_id
from tillbook.operators.sieve import sparse_lookup_join, split_by_bloom_filter
from tillbook.settings import Settings
from tillbook.sources.bodies import parse_json_body

# ERP endpoint for each kind of request.
ENDPOINTS = {
    "delivery": "DeliveryNotes",
    "return": "Returns",
    "invoice": "Invoices",
    "credit_note": "CreditNotes",
    "payment": "IncomingPayments",
}

# Defaults for payment fields that the ERP requires but the POS does not provide.
INVOICE_TYPE = "it_Invoice"
CARD_VALID_UNTIL = "2049-12-31"
CARD_VOUCHER = "POS"

SENT_DOCUMENT_SCHEMA = f"""
    DocumentLines array<struct<Quantity: {AMOUNT_TYPE}>>,
    DocumentAdditionalExpenses array<struct<LineTotal: {TOTAL_TYPE}>>"""


def endpoint() -> Column:
    """Return the endpoint for a row's doc_kind."""
    return first_matching_label(
        *((col("doc_kind") == kind, name) for kind, name in ENDPOINTS.items())
    )


def build_document_requests(documents: DataFrame, settings: Settings) -> DataFrame:
    """Build a request for each nested delivery or return document."""
    body = _to_json(
        **_header_fields("doc_date", settings),
        U_BOL="drawer",
        DocumentLines=transform(
            "lines",
            lambda line: _to_struct(
                ItemCode=line["item_code"],
                Quantity=line["quantity"],
                UnitPrice=line["unit_price"],
                WarehouseCode=line["warehouse"],
            ),
        ),
        DocumentAdditionalExpenses=transform(
            "expenses",
            lambda expense: _to_struct(
                ExpenseCode=expense["expense_code"],
                LineTotal=expense["line_total"],
                DistributionMethod=expense["distribution_method"],
            ),
        ),
    )
    return documents.select("doc_kind", "txn_key", "last_ledger_id", body.alias("body"))


def build_invoice_requests(documents: DataFrame, settings: Settings) -> DataFrame:
    """Build a request for each group of drafted base documents, with summary fields to validate it."""
    expense = _to_struct(
        ExpenseCode="expense_code",
        LineTotal="line_total",
        TaxCode="tax_code",
        DistMethod="dist_method",
        Billable="billable",
        VatGroup="vat_group",
    )
    expenses = (
        invoices.consolidate_expenses(documents)
        .groupBy(*GROUP_KEY)
        .agg(_collect_sorted(expense, "appearance").alias("expenses"))
    )
    header = _to_json(
        **_header_fields("business_date", settings),
        DocumentAdditionalExpenses="expenses",
    )
    body = concat(lit('{"DocumentLines":['), "lines", lit("],"), substr(header, lit(2)))
    return (
        _render_base_lines(documents)
        .join(expenses, GROUP_KEY, "left")
        .withColumns(
            {
                "duty_label": duty_label("trans_type"),
                "reference": col("business_date").cast("string"),
            }
        )
        .select(
            *GROUP_KEY,
            endpoint().alias("endpoint"),
            "branch_id",
            "duty_label",
            "reference",
            body.alias("body"),
            "line_count",
            null_to_zero(array_size("expenses")).alias("expense_count"),
            "first_entry",
            "last_entry",
        )
    )


def render_json_fragments(documents: DataFrame) -> DataFrame:
    """Serialize the base lines of drafted documents to JSON, per group and range partition.

    Each request must end up as a single string. Partitioning by line order spreads the work for a
    high-volume account across tasks, so the final step only concatenates a few fragments.
    """
    json_lines = transform(
        "open_lines",
        lambda line_num: _to_json(
            BaseType=invoices.base_type(), BaseEntry="doc_entry", BaseLine=line_num
        ),
    )
    partitioned = with_range_partition_id(
        documents.drop("expenses"), [*GROUP_KEY, *LINE_ORDER], "slice"
    )
    return partitioned.groupBy(*GROUP_KEY, "slice").agg(
        array_join(
            _collect_sorted(array_join(json_lines, ","), *LINE_ORDER), ","
        ).alias("lines"),
        F.sum(array_size("open_lines")).alias("line_count"),
        first_line("doc_entry", "branch_id").alias("first"),
        F.max(struct(*LINE_ORDER, "doc_entry")).alias("last"),
    )


def build_payment_requests(planned_payments: DataFrame) -> DataFrame:
    """Add the doc_kind and the request `body` to planned payments."""
    cash = get(payments.entries_of("cash"), 0)
    body = _to_json(
        CardCode="card_code",
        DocDate=col("business_date").cast("string"),
        BPLID="branch_id",
        PaymentInvoices=array(
            _to_struct(
                LineNum=lit(0),
                DocEntry="doc_entry",
                InvoiceType=lit(INVOICE_TYPE),
                SumApplied="total",
            )
        ),
        CashAccount=cash["account"],
        CashSum=cash["amount"],
        PaymentCreditCards=transform(
            payments.entries_of("card"),
            lambda card: _to_struct(
                CreditCard=card["account"].try_cast("int"),
                CreditSum=card["amount"],
                CardValidUntil=lit(CARD_VALID_UNTIL),
                VoucherNum=lit(CARD_VOUCHER),
            ),
        ),
        PaymentChecks=transform(
            payments.entries_of("check"),
            lambda check: _to_struct(
                AccountNo=check["account"], CheckSum=check["amount"]
            ),
        ),
    )
    return planned_payments.withColumns({"doc_kind": lit("payment"), "body": body})


def build_first_attempts(
    requests: DataFrame, outbox: DataFrame, settings: Settings
) -> DataFrame:
    """Build the outbox rows for `requests`, assuming nothing has been queued before."""
    attempts = to_outbox_rows(requests, outbox).withColumn("attempt", lit(1))
    return _with_request_metadata(attempts, settings).select(*outbox.columns)


def build_next_attempts(
    requests: DataFrame,
    outbox: DataFrame,
    responses: DataFrame,
    recorded_responses: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build the outbox rows to append for `requests`, so that none is ever in flight twice.

    Requests accepted in the current `responses` are skipped, as are daily requests accepted in
    `recorded_responses`. A request already in the outbox is requeued only if its latest attempt
    failed. A rejection is retried as a new request. A timeout is retried with the original payload
    and id, because the ERP may have processed it.
    """
    resend_cols = [
        "request_id",
        "doc_kind",
        "series",
        "last_ledger_id",
        "snapshot",
        "body",
    ]
    last_attempts = _latest(outbox).select(
        *REQUEST_KEY, struct(*outbox.columns).alias("last")
    )
    is_settled = bool_or(
        col("doc_kind").isin(*answers.DAY_KINDS) & isnotnull("doc_entry")
    )
    history = (
        recorded_responses.withColumns(answers.request_key_columns())
        .groupBy(*REQUEST_KEY)
        .agg(F.max("sendings").alias("sendings"), is_settled.alias("settled"))
    )
    joined = lookup_join(to_outbox_rows(requests, outbox), history, REQUEST_KEY)
    joined = lookup_join(
        lookup_join(joined, last_attempts, REQUEST_KEY),
        answers.get_request_results(responses),
        REQUEST_KEY,
    )
    received_at = col("answer.received_at")
    has_failed = (received_at >= col("last.queued_at")) & (
        received_at < run_time(settings)
    )
    timed_out_attempt = when(col("answer.timed_out"), col("last"))
    is_accepted = (col("answer.succeeded") | col("settled")).eqNullSafe(True)
    to_queue = joined.filter(~is_accepted & (isnull("last") | has_failed))
    next_attempt = null_to_zero(greatest("last.attempt", "sendings")) + 1
    resend_values = {
        name: nvl2(timed_out_attempt, timed_out_attempt[name], name)
        for name in resend_cols
    }
    to_queue = to_queue.withColumns({"attempt": next_attempt, **resend_values})
    return _with_request_metadata(to_queue, settings).select(*outbox.columns)


def get_request_states(outbox: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each request's latest attempt with its response (`answer`) and status (`reply`).

    The status is accepted, refused or unanswered. Both sides have one row per request, so the join
    has no skew and needs no additional shuffle.
    """
    status = first_matching_label(
        (col("answer.succeeded"), "accepted"),
        (col("answer.received_at") >= col("queued_at"), "refused"),
        otherwise="unanswered",
    )
    joined = _latest(outbox).join(
        answers.get_request_results(responses), REQUEST_KEY, "left"
    )
    return joined.select(*outbox.columns, "answer", status.alias("reply"))


def join_request_states(requests: DataFrame, states: DataFrame) -> DataFrame:
    """Inner join materialized `requests` to a small set of `get_request_states` rows."""
    attempt_key = {**answers.request_key_columns(), "attempt": col("attempt")}
    keyed_states = states.withColumns(attempt_key).select(
        *attempt_key, "answer", "reply"
    )
    return sparse_lookup_join(requests, keyed_states, attempt_key, "inner")


def get_open_requests(outbox: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the latest attempt of each request that is not yet accepted, with a `failed` flag."""
    states = get_request_states(outbox, responses).filter(col("reply") != "accepted")
    return states.select(*outbox.columns, (col("reply") == "refused").alias("failed"))


def build_retries(states: DataFrame, settings: Settings) -> DataFrame:
    """Build outbox rows that retry the refused requests in `states` with their original payload."""
    should_retry = (col("reply") == "refused") & (
        col("answer.received_at") < run_time(settings)
    )
    reused_id = when(col("answer.timed_out"), col("request_id"))
    retry_cols = {
        **answers.request_key_columns(),
        "attempt": col("attempt") + 1,
        "request_id": reused_id,
    }
    retries = _with_request_metadata(
        states.filter(should_retry).withColumns(retry_cols), settings
    )
    return retries.drop(*REQUEST_KEY, "answer", "reply")


def drop_accepted_requests(outbox: DataFrame, responses: DataFrame) -> DataFrame:
    """Remove all attempts of the requests accepted in `responses` from the outbox.

    The requests to keep are found by key alone, which avoids shuffling the bodies of the others.
    """
    key_cols = answers.request_key_columns()
    accepted_keys = (
        answers.parse_responses(responses).filter("succeeded").select(*key_cols)
    )
    open_keys = (
        outbox.withColumns(key_cols)
        .select(*key_cols)
        .distinct()
        .join(accepted_keys, REQUEST_KEY, "anti")
    )
    return lookup_join(
        split_by_bloom_filter(outbox, open_keys, key_cols).may_match,
        accepted_keys,
        key_cols,
        "left_anti",
    )


def parse_sent_documents(outbox: DataFrame) -> DataFrame:
    """Return each transaction's latest request, with counts and totals parsed from its body."""
    document_requests = outbox.filter(
        col("endpoint").isin([ENDPOINTS[k] for k in answers.DOCUMENT_KINDS])
    )
    return parse_json_body(_latest(document_requests), SENT_DOCUMENT_SCHEMA).select(
        "txn_key",
        "endpoint",
        "request_id",
        "body",
        null_to_zero(array_size("DocumentLines")).alias("line_count"),
        null_to_zero(array_size("DocumentAdditionalExpenses")).alias("expense_count"),
        null_to_zero(array_sum("DocumentLines.Quantity")).alias("quantity_total"),
        null_to_zero(array_sum("DocumentAdditionalExpenses.LineTotal")).alias(
            "expense_total"
        ),
    )


def to_outbox_rows(requests: DataFrame, outbox: DataFrame) -> DataFrame:
    """Conform requests to the outbox schema, null-filling missing columns, and add the request key."""
    aligned = requests.drop("request_id").unionByName(
        outbox.limit(0), allowMissingColumns=True
    )
    return aligned.select(*outbox.columns).withColumns(answers.request_key_columns())


def _with_request_metadata(attempts: DataFrame, settings: Settings) -> DataFrame:
    """Add request_id, queued_at and endpoint. New ids depend only on series, key and attempt."""
    new_id = sha2(
        concat_ws("|", "series", *REQUEST_KEY, col("attempt").cast("string")), 256
    )
    return attempts.withColumns(
        {
            "request_id": coalesce("request_id", new_id),
            "queued_at": run_time(settings),
            "endpoint": endpoint(),
        }
    )


def _latest(outbox: DataFrame) -> DataFrame:
    attempts = outbox.withColumns(
        {**answers.request_key_columns(), "age": -col("attempt")}
    )
    return first_row_per_key(attempts, REQUEST_KEY, ["age"]).drop("age")


def _render_base_lines(documents: DataFrame) -> DataFrame:
    """Return each group's base lines as comma-separated JSON, with its branch and first/last entry."""
    groups = render_json_fragments(documents).groupBy(*GROUP_KEY)
    return groups.agg(
        array_join(_collect_sorted(col("lines"), "slice"), ",").alias("lines"),
        F.sum("line_count").cast("int").alias("line_count"),
        F.min("first")["branch_id"].alias("branch_id"),
        F.min("first")["doc_entry"].alias("first_entry"),
        F.max("last")["doc_entry"].alias("last_entry"),
    )


def _header_fields(date_col: str, settings: Settings) -> dict[str, Column | str]:
    """Return the header fields shared by deliveries, returns, invoices and credit notes."""
    date = col(date_col).cast("string")
    return {
        "CardCode": "card_code",
        "BPL_IDAssignedToInvoice": "branch_id",
        "DocDate": date,
        "TaxDate": date,
        "DocDueDate": date,
        "U_Type": "duty_label",
        "NumAtCard": "reference",
        "Comments": lit(
            f"Booked from till data at {settings.run_at:%Y-%m-%d %H:%M:%S}"
        ),
    }


def _collect_sorted(value: Column, *order_by: str) -> Column:
    """Aggregate a group's values into an array sorted by `order_by`."""
    return sort_array(collect_list(struct(*order_by, value.alias("value"))))["value"]


def _to_struct(**fields: Column | str) -> Column:
    return struct(*(as_column(value).alias(name) for name, value in fields.items()))


def _to_json(**fields: Column | str) -> Column:
    """Serialize `fields` to a JSON object, omitting nulls because the ERP would reject them."""
    return to_json(_to_struct(**fields), {"ignoreNullFields": "true"})
