"""The sync pipeline from POS lines to queued deliveries and returns, and its standalone stages."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from tillbook.functions.ledger import LINE_KEY, is_unposted
from tillbook.functions.text import first_matching_label
from tillbook.operators import (
    allocation,
    documents,
    outbox,
    quarantine,
    reservations,
    tills,
)
from tillbook.operators.keyed import (
    apply_changes,
    apply_changes_where,
    anti_join,
    semi_join,
)
from tillbook.operators.running_stock import running_fits
from tillbook.operators.sieve import split_by_bloom_filter
from tillbook.plans.loading import empty_load_plan, plan_load
from tillbook.plans.runs import (
    aggregate_counters,
    finish,
    build_outbox_appends,
    split_settled_lines,
    counter_increments,
    zero_counters,
)
from tillbook.plans.stock import (
    StockState,
    compute_running_stock_state,
    read_stock,
    read_snapshot_state,
)
from tillbook.settings import Settings
from tillbook.sources.books import Books, ChangeSet
from tillbook.sources.scratch import materialize, run_concurrently

INGEST_COUNTERS = {"ingest": ("new", "duplicate", "excluded", "unmapped")}
SYNC_COUNTERS = {
    **INGEST_COUNTERS,
    "stock_recheck": ("released", "blocked"),
    "retry": ("released",),
    "documents": allocation.OUTCOMES,
}

# Ledger columns that appear in neither documents nor quarantine rows.
_NON_POSTING_COLUMNS = ["doc_num", "seq", "return_ticket", "return_drawer", "tax_code"]
# Backfilled columns that are no longer needed once a line has its header.
_HEADER_COLUMNS = ["trans_type", "sales_tax", "tax_code", "ticket_no"]
# Expressions that convert a line outcome into a ledger update.
_POSTING_MARKER_EXPRS = ["ledger_id", "mark AS doc_num", "entry_mark AS doc_entry"]


class SyncPlan(NamedTuple):
    """A sync run that has been computed but not committed.

    Attributes:
        unjudged: The non-pending lines that stay in the live ledger, after the stock recheck.
        finished: The lines to move from the live ledger to the archive.
        errors: The quarantine, excluding released transactions.
        supply: The stock state at the start of the run.
        allocated: The pending lines, each with its allocated warehouse.
        outcomes: The pending transactions, each with its outcome and totals.
        tallies: The run's counter increments.
        memory: The load checkpoint to commit.
        idle: True if the store map is empty, in which case the plan contains no lines.
    """

    unjudged: DataFrame
    finished: DataFrame
    errors: DataFrame
    supply: StockState
    allocated: DataFrame
    outcomes: DataFrame
    tallies: list[DataFrame]
    memory: ChangeSet
    idle: bool

    def ready_lines(self) -> DataFrame:
        """Return the allocated lines of the transactions that are ready to post."""
        rejected = self.outcomes.filter(col("outcome") != "ready")
        maybe_rejected, ready = split_by_bloom_filter(
            self.allocated, rejected, ["txn_key"]
        )
        return allocation.ready_lines(maybe_rejected, self.outcomes).unionByName(ready)


def plan_sync(
    books: Books,
    settings: Settings,
    running_stock: bool = False,
    backlog_only: bool = False,
) -> SyncPlan:
    """Plan a sync: load POS lines, release quarantined transactions, then allocate warehouses.

    See `sync_sales` for `running_stock`. With `backlog_only`, the load is skipped.
    """
    # Without a store map every pending transaction would be quarantined as unmapped.
    is_noop = books["store_map"].isEmpty()
    existing_lines, errors = (
        books[t].filter(lit(not is_noop)) for t in ("sales_ledger", "delivery_errors")
    )
    load_plan, stock_state, store_map = run_concurrently(
        books.spark,
        lambda: (
            empty_load_plan(books)
            if is_noop or backlog_only
            else plan_load(books, settings)
        ),
        lambda: (
            compute_running_stock_state(books, settings)
            if running_stock
            else read_snapshot_state(books)
        ),
        lambda: materialize(tills.summarize_store_map(books["store_map"])),
    )
    if is_strict := stock_state.choices is not None:
        existing_lines = reservations.without_lapsed(
            existing_lines, stock_state.choices
        )
    ledger = existing_lines.unionByName(load_plan.lines)
    stock = stock_state.stock
    unposted = ledger.filter(is_unposted())

    rechecked = _recheck_stock_errors(errors, ledger, store_map, stock, settings)
    releases = quarantine.releases(errors, rechecked, settings)
    still_quarantined = releases.filter("NOT released")
    # The recheck compares every line to the same stock, so under strict stock it only releases
    # transactions and saves no warehouses.
    saved_warehouses = _get_saved_warehouses(
        rechecked.limit(0) if is_strict else rechecked
    )

    skipped_keys = still_quarantined.select("txn_key").union(
        stock_state.in_flight.select("txn_key")
    )
    # Only lines of quarantined or in-flight transactions are skipped or have a saved warehouse.
    attempted_keys = errors.select("txn_key").union(
        stock_state.in_flight.select("txn_key")
    )
    maybe_attempted, unattempted = split_by_bloom_filter(
        _with_original_columns(unposted), attempted_keys, ["txn_key"]
    )
    maybe_attempted = materialize(apply_changes(maybe_attempted, saved_warehouses))
    unattempted = unattempted.withColumns(allocation.backfilled_columns())
    pending = allocation.get_pending_lines(maybe_attempted, skipped_keys).unionByName(
        unattempted
    )
    with_rules = allocation.assign_rules(pending, store_map, settings).drop(
        *_HEADER_COLUMNS
    )
    with_rules = materialize(with_rules, bulky=True)
    fallbacks = (
        running_fits(with_rules, stock)
        if running_stock
        else allocation.find_fallback_warehouses(with_rules, stock)
    )
    allocated = materialize(
        allocation.apply_fallback_warehouses(with_rules, fallbacks), bulky=True
    )
    extra_aggs = {"warehouses": allocation.chosen_warehouses()} if running_stock else {}
    outcomes = materialize(documents.document_totals(allocated, settings, **extra_aggs))
    counters = [
        zero_counters(books.spark, SYNC_COUNTERS),
        *load_plan.tallies,
        _recheck_counts(rechecked),
        counter_increments(
            "retry",
            releases.filter("retried AND restocked IS NOT TRUE"),
            lit("released"),
        ),
        counter_increments("documents", outcomes, "outcome"),
    ]
    out_of_stock_keys = allocated.filter(col("rule") == "no_stock").select(*LINE_KEY)
    retained, completed = split_settled_lines(
        existing_lines, errors.select(*LINE_KEY).union(out_of_stock_keys)
    )
    skipped_lines = semi_join(maybe_attempted, skipped_keys, ["txn_key"]).select(
        *ledger.columns
    )
    non_pending = apply_changes(retained, saved_warehouses).unionByName(skipped_lines)
    errors = semi_join(errors, still_quarantined, ["txn_key"])
    return SyncPlan(
        non_pending,
        completed,
        errors,
        stock_state,
        allocated,
        outcomes,
        counters,
        load_plan.memory,
        is_noop,
    )


def commit_sync(books: Books, plan: SyncPlan, job: str, settings: Settings) -> None:
    """Commit a plan's lines, warehouses, errors and requests together, logged under `job`."""
    if plan.idle:
        return
    # A stock shortage marks only the out-of-stock lines, which are identified by their own rule.
    txn_level_outcomes = plan.outcomes.filter(col("outcome") != "no_stock")
    line_outcomes = allocation.with_line_outcomes(
        plan.allocated, txn_level_outcomes, settings
    )
    processed_lines = _restore_ledger_lines(line_outcomes).select(
        *plan.unjudged.columns
    )
    errors = quarantine.upsert_errors(
        plan.errors, line_outcomes.filter("quarantined"), settings
    )
    requests = _build_requests(plan.ready_lines(), settings)
    requests = requests.withColumn("snapshot", lit(plan.supply.snapshot).cast("bigint"))
    requests = build_outbox_appends(books, requests, settings, plan.supply.inbox)
    tables = {
        "sales_ledger": plan.unjudged.unionByName(processed_lines),
        "delivery_errors": errors,
    }
    if plan.supply.choices is not None:
        tables["provisional_warehouses"] = reservations.choices_after(
            plan.supply.choices, line_outcomes
        )
        # A timed-out request was not re-evaluated, so it is retried unchanged.
        not_quarantined = anti_join(plan.supply.in_flight, plan.errors, ["txn_key"])
        requests = requests.unionByName(outbox.build_retries(not_quarantined, settings))
    appends = {"ledger_archive": plan.finished, "outbox": requests}
    finish(books, job, settings, plan.tallies, tables, appends, along=plan.memory)


def sync_sales(
    books: Books, settings: Settings, running_stock: bool = False
) -> DataFrame:
    """Run all sync stages and return each pending transaction's outcome and totals.

    By default, all transactions are checked against the same stock snapshot. With `running_stock`,
    each is checked against the balance after earlier deliveries and returns, and the result also
    lists its warehouses. Requests sent by earlier runs then take priority: they are deducted from
    stock and not re-evaluated while awaiting a reply. A late-arriving ticket therefore never gets a
    unit that is already reserved.

    A warehouse saved by an earlier attempt or by the stock recheck is not checked again unless
    `strict_stock` is set, which implies running stock.

    The ledger, archive, quarantine and outbox are updated in one commit. Nothing is marked posted
    until the ERP's replies are recorded, and an unanswered request is not queued again. Lines that
    arrive after their transaction was sent get an additional document, which repeats the ticket's
    full sales tax.
    """
    running_stock = running_stock or settings.strict_stock
    plan = plan_sync(books, settings, running_stock)
    commit_sync(
        books, plan, "sync_running_stock" if running_stock else "sync_sales", settings
    )
    return plan.outcomes.drop("gap")


def sync_running_stock(books: Books, settings: Settings) -> DataFrame:
    """Run `sync_sales` with running stock, so that stock-checked deliveries never oversell."""
    return sync_sales(books, settings, running_stock=True)


def preview_sync(books: Books, settings: Settings) -> DataFrame:
    """Dry-run a sync and return the counters it would report."""
    return aggregate_counters(plan_sync(books, settings).tallies)


def ingest_pos_lines(books: Books, settings: Settings) -> DataFrame:
    """Append the new POS lines to the ledger and return them. Requires no ERP data."""
    load_plan = plan_load(books, settings)
    counters = [zero_counters(books.spark, INGEST_COUNTERS), *load_plan.tallies]
    appends = {"sales_ledger": load_plan.lines}
    finish(
        books,
        "ingest_pos_lines",
        settings,
        counters,
        append=appends,
        along=load_plan.memory,
    )
    return load_plan.lines


def recheck_stock(books: Books, settings: Settings) -> DataFrame:
    """Release transactions whose out-of-stock lines are all available; return the lines checked."""
    ledger = books["sales_ledger"]
    errors = books["delivery_errors"]
    rechecked = _recheck_stock_errors(
        errors, ledger, books["store_map"], read_stock(books), settings
    )
    tables = {
        "sales_ledger": apply_changes(ledger, _get_saved_warehouses(rechecked)),
        "delivery_errors": anti_join(errors, rechecked.filter("released"), ["txn_key"]),
    }
    finish(
        books, "recheck_stock", settings, [_recheck_counts(rechecked)], replace=tables
    )
    return rechecked.drop("doc_num")


def release_posting_errors(books: Books, settings: Settings) -> DataFrame:
    """Release retryable transactions and return a report of every quarantined transaction."""
    errors = books["delivery_errors"]
    retryable = quarantine.retryable_transactions(errors, settings)
    finish(
        books,
        "release_posting_errors",
        settings,
        [counter_increments("retry", retryable, lit("released"))],
        replace={"delivery_errors": anti_join(errors, retryable, ["txn_key"])},
    )
    return quarantine.retry_report(errors, books["sales_ledger"], settings)


def read_pending_lines(books: Books) -> DataFrame:
    """Return the lines that are waiting to be posted."""
    return allocation.get_pending_lines(books["sales_ledger"], books["delivery_errors"])


def allocate_pending(books: Books, settings: Settings) -> DataFrame:
    """Return the pending lines with their allocated warehouses, without committing anything."""
    pending = read_pending_lines(books)
    return allocation.allocate_warehouses(
        pending, books["store_map"], read_stock(books), settings
    )


def save_warehouses(books: Books, settings: Settings) -> DataFrame:
    """Save automatic warehouse assignments and return each unposted line's resulting warehouse."""
    ledger = books["sales_ledger"]
    assignments = materialize(
        _get_saved_warehouses(_compute_line_outcomes(books, settings))
    )
    finish(
        books,
        "save_warehouses",
        settings,
        [counter_increments("warehouses", assignments, lit("saved"))],
        replace={
            "sales_ledger": apply_changes_where(ledger, is_unposted(), assignments)
        },
    )
    unposted = ledger.filter(is_unposted()).select("ledger_id", "txn_key", "warehouse")
    return apply_changes(
        unposted.withColumn("saved", lit(False)),
        assignments.withColumn("saved", lit(True)),
    )


def route_errors(books: Books, settings: Settings) -> DataFrame:
    """Mark and quarantine the lines that can't be posted, and return the marked lines."""
    marked = materialize(
        _compute_line_outcomes(books, settings).filter(isnotnull("mark"))
    )
    failed = marked.filter("quarantined")
    errors = quarantine.upsert_errors(books["delivery_errors"], failed, settings)
    ledger = apply_changes_where(
        books["sales_ledger"], is_unposted(), marked.selectExpr(*_POSTING_MARKER_EXPRS)
    )
    tables = {"sales_ledger": ledger, "delivery_errors": errors}
    finish(
        books,
        "route_errors",
        settings,
        [counter_increments("marks", marked, "outcome")],
        replace=tables,
    )
    return marked.select(
        "ledger_id",
        "txn_key",
        "line_no",
        col("mark").alias("doc_num"),
        coalesce("entry_mark", "doc_entry").alias("doc_entry"),
        "error_class",
        "quarantined",
    )


def build_documents(books: Books, settings: Settings) -> DataFrame:
    """Write a nested document per ready transaction for review, and return the resulting table."""
    sales_documents = documents.build_documents(
        _get_ready_lines(books, settings), settings
    )
    books.commit(replace={"sales_documents": sales_documents})
    return books["sales_documents"]


def write_outbox(books: Books, settings: Settings) -> DataFrame:
    """Queue a request for each ready transaction and return each transaction's current request."""
    ready_lines = _get_ready_lines(books, settings)
    books.commit(
        append={"outbox": build_document_outbox_rows(books, ready_lines, settings)}
    )
    return outbox.parse_sent_documents(
        semi_join(books["outbox"], ready_lines, ["txn_key"])
    )


def build_document_outbox_rows(
    books: Books, ready_lines: DataFrame, settings: Settings
) -> DataFrame:
    """Build the outbox rows that request deliveries and returns for `ready_lines`."""
    return build_outbox_appends(books, _build_requests(ready_lines, settings), settings)


def _build_requests(ready_lines: DataFrame, settings: Settings) -> DataFrame:
    return outbox.build_document_requests(
        documents.build_documents(ready_lines, settings), settings
    )


def _with_original_columns(lines: DataFrame) -> DataFrame:
    """Copy each column that posting backfills, so that `_restore_ledger_lines` can restore it."""
    return lines.withColumns(
        {f"stored_{name}": col(name) for name in allocation.backfilled_columns()}
    )


def _restore_ledger_lines(line_outcomes: DataFrame) -> DataFrame:
    """Revert backfilled columns to their stored values and apply posting markers and warehouses."""
    return line_outcomes.withColumns(
        {
            **{name: col(f"stored_{name}") for name in allocation.backfilled_columns()},
            "doc_num": coalesce("mark", "doc_num"),
            "doc_entry": coalesce("entry_mark", "doc_entry"),
            "warehouse": coalesce("saved_warehouse", "warehouse"),
        }
    )


def _recheck_stock_errors(
    errors: DataFrame,
    ledger: DataFrame,
    store_map: DataFrame,
    stock: DataFrame,
    settings: Settings,
) -> DataFrame:
    out_of_stock_lines = quarantine.stock_error_lines(errors, ledger)
    rechecked = quarantine.recheck_lines(out_of_stock_lines, store_map, stock, settings)
    return materialize(quarantine.release_restocked(rechecked))


def _compute_line_outcomes(books: Books, settings: Settings) -> DataFrame:
    allocated = materialize(
        allocate_pending(books, settings).drop(*_NON_POSTING_COLUMNS)
    )
    outcomes = allocation.compute_transaction_outcomes(
        allocated, gap=allocation.first_unmapped_line()
    )
    return allocation.with_line_outcomes(allocated, outcomes, settings)


def _get_ready_lines(books: Books, settings: Settings) -> DataFrame:
    allocated = materialize(
        allocate_pending(books, settings).drop(*_NON_POSTING_COLUMNS, "description")
    )
    return allocation.ready_lines(
        allocated, allocation.compute_transaction_outcomes(allocated)
    )


def _get_saved_warehouses(lines: DataFrame) -> DataFrame:
    return lines.select("ledger_id", col("saved_warehouse").alias("warehouse")).dropna()


def _recheck_counts(rechecked: DataFrame) -> DataFrame:
    outcome = first_matching_label((col("released"), "released"), otherwise="blocked")
    return counter_increments(
        "stock_recheck", rechecked.select("txn_key", "released").distinct(), outcome
    )
