"""Post late-arriving lines, which a till uploads after their transaction has been posted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillbook.functions.ledger import is_posted
from tillbook.operators import allocation, documents
from tillbook.operators.keyed import lookup_join, semi_join
from tillbook.plans import recording, sync
from tillbook.plans.exchange import Gateway, dispatch, due_requests
from tillbook.plans.loading import get_transaction_lines, plan_load
from tillbook.plans.runs import finish, counter_increments
from tillbook.plans.stock import read_stock
from tillbook.settings import Settings
from tillbook.sources.books import Books
from tillbook.sources.scratch import materialize


def post_late_lines(books: Books, settings: Settings, gateway: Gateway) -> DataFrame:
    """Load new lines and send one follow-up document per posted transaction that received any.

    Responses already received are recorded first, so they cannot mark a late line as posted. A
    follow-up document contains all the transaction's pending lines and repeats the ticket's full
    sales tax. Returns each such transaction with its outcome and the `doc_num` from its response.

    Each step commits separately. A rerun reloads nothing and sends only unsent requests.
    """
    recording.record_document_results(books, settings)
    report = _enqueue_follow_up_documents(books, settings)
    clock = settings.running_clock()
    due = due_requests(books, clock)
    follow_up_requests = semi_join(
        due, get_transaction_lines(books, due).filter(is_posted()), ["txn_key"]
    )
    sent = dispatch(
        books, gateway, materialize(follow_up_requests), settings, clock
    ).states
    recorded = semi_join(
        recording.record_document_results(books, settings), sent, ["txn_key"]
    )
    doc_nums = recorded.groupBy("txn_key").agg(F.max("doc_num").alias("doc_num"))
    return lookup_join(report, doc_nums, ["txn_key"])


def _enqueue_follow_up_documents(books: Books, settings: Settings) -> DataFrame:
    new_lines, load_counters, load_state = plan_load(books, settings)
    new_line_counts = new_lines.groupBy("txn_key").agg(count("*").alias("late_lines"))
    posted = get_transaction_lines(books, new_lines).filter(is_posted())
    earlier_doc_nums = posted.groupBy("txn_key").agg(
        F.max("doc_num").alias("earlier_doc_num")
    )
    late_txns = materialize(new_line_counts.join(earlier_doc_nums, "txn_key"))

    lines = lookup_join(
        books["sales_ledger"].unionByName(new_lines),
        late_txns,
        ["txn_key"],
        "left_semi",
    )
    pending = allocation.get_pending_lines(lines, books["delivery_errors"])
    stock = read_stock(books)
    allocated = materialize(
        allocation.allocate_warehouses(pending, books["store_map"], stock, settings)
    )
    outcomes = documents.document_totals(allocated, settings)
    report = lookup_join(late_txns, outcomes, ["txn_key"]).select(
        *late_txns.columns,
        coalesce("outcome", lit("quarantined")).alias("outcome"),
        when(col("outcome") == "ready", col("doc_kind")).alias("doc_kind"),
        "line_count",
        "goods_total",
        "sales_tax",
        "fee",
    )
    requests = sync.build_document_outbox_rows(
        books, allocation.ready_lines(allocated, outcomes), settings
    )
    finish(
        books,
        "post_late_lines",
        settings,
        [*load_counters, counter_increments("further_documents", report, "outcome")],
        append={"sales_ledger": new_lines, "outbox": requests},
        along=load_state,
    )
    return report
