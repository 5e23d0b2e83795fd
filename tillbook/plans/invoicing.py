"""The invoicing job, from POS tenders to queued invoices and payments, and its standalone stages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from tillbook.functions.dates import is_business_date_in_window
from tillbook.functions.ledger import DAY_KEY, document_kind
from tillbook.operators import (
    catch_up,
    invoices,
    outbox,
    payments,
    register,
    tenders,
    tills,
)
from tillbook.operators.invoices import GROUP_KEY, Drafts
from tillbook.operators.keyed import anti_join, lookup_join, upsert, with_new_ids
from tillbook.plans.loading import get_transaction_lines
from tillbook.plans.runs import (
    finish,
    build_outbox_appends,
    counter_increments,
    zero_counters,
)
from tillbook.settings import Settings
from tillbook.sources.books import Books
from tillbook.sources.scratch import materialize, run_concurrently


def invoice_days(
    books: Books, settings: Settings, payments_only: bool = False
) -> DataFrame:
    """Load tenders, bill every complete account-day and retry the payments of earlier invoices.

    A new invoice's payment is only planned, because it must reference a doc_entry that the ERP has
    not assigned yet. It is queued by `pay_new_invoices`, or by the first run after the response is
    recorded. Returns each group's status, or the loaded payments if `payments_only` is set.
    """
    if payments_only:
        return load_payments(books, settings)
    stored_invoices = books["daily_invoices"]
    new_payments, drafts = run_concurrently(
        books.spark,
        lambda: _build_new_payments(books, settings),
        lambda: draft_invoices(books, settings),
    )
    groups, unpaid, is_invoice = (
        drafts.groups,
        _get_unpaid_invoices(books),
        col("doc_kind") == "invoice",
    )
    if books.folders("closing_days"):
        unpaid = register.with_planned_branch(unpaid, groups.filter(is_invoice))
        groups = anti_join(groups, books["closing_days"], DAY_KEY)
    new_invoices = groups.filter((col("status") == "ready") & is_invoice)
    outstanding = unpaid.unionByName(
        new_invoices.select(*DAY_KEY, "branch_id"), allowMissingColumns=True
    )
    all_payments = books["store_payments"].unionByName(new_payments)
    planned, requests, failures = run_concurrently(
        books.spark,
        lambda: materialize(_plan_payments(books, outstanding, all_payments)),
        lambda: materialize(outbox.build_invoice_requests(drafts.documents, settings)),
        lambda: with_new_ids(
            register.unbillable_results(groups), "invoice_id", stored_invoices
        ),
    )
    is_new = isnull("invoice_id")
    payable = outbox.build_payment_requests(payments.payable(planned))
    request_columns = [*GROUP_KEY, "body"]
    requests = requests.select(*request_columns).union(
        payable.filter(~is_new).select(*request_columns)
    )
    finish(
        books,
        "invoice_days",
        settings,
        [
            *_payment_load_counts(new_payments),
            counter_increments("invoices", drafts.groups, "status"),
            counter_increments("payment_retries", planned.filter(~is_new), "status"),
        ],
        replace={
            "daily_invoices": register.merge_results(
                stored_invoices, failures, settings
            ),
            "planned_payments": _update_planned_payments(books, payable.filter(is_new)),
        },
        append={
            "store_payments": new_payments,
            "outbox": build_outbox_appends(books, requests, settings),
        },
    )
    first_payments = planned.filter(is_new).select(
        *DAY_KEY,
        lit("invoice").alias("doc_kind"),
        col("status").alias("payment_status"),
        col("total").alias("payment_total"),
    )
    return drafts.groups.drop("branch_id").join(first_payments, GROUP_KEY, "left")


def pay_new_invoices(books: Books, settings: Settings) -> DataFrame:
    """Register the invoices that the ERP has just accepted, and queue their first payments.

    Tenders are loaded first. Each payment uses the branch of its invoice's group.
    Returns each of these invoices with its status and, if it is ready, the request body.
    """
    stored_invoices = books["daily_invoices"]
    lines = window_lines(books, settings)
    groups = invoices.invoice_groups(
        invoices.base_documents(invoices.candidate_lines(lines, stored_invoices))
    )
    responses = books["erp_responses"].filter(is_business_date_in_window(settings))
    accepted_without_ids = register.accepted_invoices(
        groups, stored_invoices, responses
    )
    new_payments, accepted = run_concurrently(
        books.spark,
        lambda: _build_new_payments(books, settings),
        lambda: with_new_ids(accepted_without_ids, "invoice_id", stored_invoices),
    )
    status = when(isnotnull("payment_doc_num"), "already_paid").otherwise(col("status"))
    planned = _plan_payments(
        books, accepted, books["store_payments"].unionByName(new_payments)
    )
    planned = materialize(planned.withColumn("status", status))
    requests = outbox.build_payment_requests(planned)
    payable = payments.payable(requests)
    finish(
        books,
        "pay_new_invoices",
        settings,
        [
            *_payment_load_counts(new_payments),
            counter_increments("first_payments", planned, "status"),
        ],
        replace={
            "daily_invoices": register.merge_results(
                stored_invoices, accepted, settings
            ),
            "planned_payments": _update_planned_payments(books, payable),
        },
        append={
            "store_payments": new_payments,
            "outbox": build_outbox_appends(books, payable, settings),
        },
    )
    body = when(col("status") == "ready", col("body")).alias("body")
    report_columns = ["doc_num", "doc_entry", "branch_id", "tender_count", "total"]
    return requests.select(*DAY_KEY, *report_columns, "status", body)


def bill_stranded_documents(books: Books, settings: Settings) -> DataFrame:
    """Bill open deliveries and returns whose day is already invoiced or has left the window.

    Each such day gets a catch-up invoice and credit note once it is complete. The
    catch_up_documents table tracks which documents each request bills; the invoice register is not
    modified. Groups with an open or accepted request are skipped, so no document is billed twice.

    Returns each group with its status and, if it is ready, the request body.
    """
    open_documents, store_map = run_concurrently(
        books.spark,
        lambda: materialize(catch_up.get_open_documents(books["erp_documents"])),
        lambda: materialize(tills.summarize_store_map(books["store_map"])),
    )
    orphaned_documents = materialize(
        catch_up.find_orphaned_documents(
            open_documents, books.ledger(), store_map, books["daily_invoices"], settings
        )
    )
    active_lines = tills.with_day_key(books["sales_ledger"], store_map)
    groups = materialize(
        catch_up.build_catch_up_groups(
            orphaned_documents,
            active_lines,
            books["delivery_errors"],
            books["erp_responses"],
        )
    )
    billable = lookup_join(
        orphaned_documents,
        groups.filter(col("status") == "ready"),
        GROUP_KEY,
        "left_semi",
    )
    requests = materialize(
        outbox.build_invoice_requests(billable, settings).select(*GROUP_KEY, "body")
    )
    requests_with_series = requests.withColumn("series", lit(catch_up.SERIES))
    outbox_rows = materialize(
        build_outbox_appends(books, requests_with_series, settings)
    )
    request_ids = outbox_rows.filter(isnotnull("series")).select(
        *GROUP_KEY, "request_id"
    )
    new_request_ids = anti_join(
        request_ids, books["catch_up_documents"], ["request_id"]
    )
    finish(
        books,
        "bill_stranded_documents",
        settings,
        [counter_increments("catch_up", groups, "status")],
        append={
            "outbox": outbox_rows,
            "catch_up_documents": lookup_join(
                billable, new_request_ids, GROUP_KEY, "inner"
            ),
        },
    )
    return lookup_join(groups, requests, GROUP_KEY)


def load_payments(books: Books, settings: Settings) -> DataFrame:
    """Append and return the in-window tenders of transactions that have no payment yet."""
    new_payments = _build_new_payments(books, settings)
    finish(
        books,
        "load_payments",
        settings,
        _payment_load_counts(new_payments),
        append={"store_payments": new_payments},
    )
    return new_payments


def draft_invoices(books: Books, settings: Settings) -> Drafts:
    """Draft the invoices that can be billed now, without modifying any table."""
    lines = window_lines(books, settings)
    errors = books["delivery_errors"]
    return invoices.draft_invoices(
        lines, _get_settled_days(books), errors, books["erp_documents"]
    )


def get_required_base_documents(books: Books, settings: Settings) -> DataFrame:
    """Return the doc_kind and doc_entry of each unbilled line's base document."""
    candidates = invoices.candidate_lines(
        window_lines(books, settings), _get_settled_days(books)
    )
    return candidates.select(document_kind().alias("doc_kind"), "doc_entry")


def build_invoices(books: Books, settings: Settings) -> DataFrame:
    """Queue an invoice or credit note for each complete group, and return the requests."""
    documents = draft_invoices(books, settings).documents
    requests = materialize(outbox.build_invoice_requests(documents, settings))
    finish(
        books,
        "build_invoices",
        settings,
        [counter_increments("requests", requests, "doc_kind")],
        append={"outbox": build_outbox_appends(books, requests, settings)},
    )
    return requests


def plan_outstanding_payments(books: Books) -> DataFrame:
    """Plan a payment for each posted but unpaid invoice, without modifying any table."""
    return _plan_payments(books, _get_unpaid_invoices(books), books["store_payments"])


def settle_unpaid(books: Books, settings: Settings) -> DataFrame:
    """Queue a payment for each payable invoice, and return the plans for all unpaid invoices.

    No error is recorded for an invoice that can't be paid. It stays unpaid and is retried next run.
    """
    planned = materialize(plan_outstanding_payments(books))
    requests = outbox.build_payment_requests(payments.payable(planned))
    finish(
        books,
        "settle_unpaid",
        settings,
        [counter_increments("payment_retries", planned, "status")],
        append={"outbox": build_outbox_appends(books, requests, settings)},
    )
    return planned


def window_lines(books: Books, settings: Settings) -> DataFrame:
    """Return the ledger lines in the invoicing window that have a day key."""
    return tills.with_day_key(books.ledger(settings.window_days), books["store_map"])


def get_unloaded_tenders(books: Books, settings: Settings) -> DataFrame:
    """Return the in-window tenders, matched to transactions that have no payment yet."""
    window_tenders = books["pos_tenders"].filter(is_business_date_in_window(settings))
    uploads, tickets = run_concurrently(
        books.spark,
        lambda: tenders.uploads_of(window_tenders, books["pos_lines"]),
        lambda: materialize(
            tenders.ledger_tickets(books.ledger(settings.window_days), settings)
        ),
    )
    return tenders.match_tenders(
        tenders.distinct_tenders(window_tenders),
        tenders.ticket_counters(uploads),
        tenders.not_loaded(tickets, books["store_payments"]),
    )


def _build_new_payments(books: Books, settings: Settings) -> DataFrame:
    new_payments = tenders.to_payments(get_unloaded_tenders(books, settings), settings)
    return with_new_ids(new_payments, "payment_id", books["store_payments"])


def _get_settled_days(books: Books) -> DataFrame:
    """Return the invoice register, excluding days just posted by an in-progress close.

    Those days may still need a credit note.
    """
    if not books.folders("closing_days"):
        return books["daily_invoices"]
    return anti_join(books["daily_invoices"], books["closing_days"], DAY_KEY)


def _get_unpaid_invoices(books: Books) -> DataFrame:
    unpaid = register.unpaid_invoices(books["daily_invoices"])
    return register.with_planned_branch(unpaid, books["planned_payments"])


def _update_planned_payments(books: Books, payable: DataFrame) -> DataFrame:
    """Return planned_payments with paid invoices removed and the `payable` rows upserted."""
    stored_plans = books["planned_payments"]
    paid = books["daily_invoices"].filter(isnotnull("payment_doc_num"))
    return upsert(
        anti_join(stored_plans, paid, DAY_KEY),
        payable.select(*stored_plans.columns),
        DAY_KEY,
    )


def _plan_payments(
    books: Books, outstanding: DataFrame, all_payments: DataFrame
) -> DataFrame:
    """Plan payments for `outstanding` invoices, reading only their days' payments and transactions."""
    day_payments = materialize(payments.taken_on_days_of(all_payments, outstanding))
    takings = payments.takings(
        day_payments, get_transaction_lines(books, day_payments), books["store_map"]
    )
    return payments.plan_payments(outstanding, takings, books["tender_map"])


def _payment_load_counts(new_payments: DataFrame) -> list[DataFrame]:
    return [
        zero_counters(new_payments.sparkSession, {"payments": ["added"]}),
        counter_increments("payments", new_payments, lit("added")),
    ]
