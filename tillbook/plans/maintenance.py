"""Idempotent setup, migration, backfill and archiving jobs."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, lit, struct, to_json

from tillbook.functions.ledger import is_unposted
from tillbook.functions.text import null_to_empty
from tillbook.operators import answers, repairs
from tillbook.operators.keyed import (
    apply_changes,
    apply_changes_where,
    anti_join,
    semi_join,
    upsert,
)
from tillbook.plans.loading import RESET_LOAD_STATE
from tillbook.plans.runs import finish, counter_increments, zero_counters
from tillbook.settings import Settings
from tillbook.sources import schemas
from tillbook.sources.books import Books, ChangeSet, Tables
from tillbook.sources.scratch import materialize, run_concurrently

LEDGER_TABLES = ("legacy_ledger", "sales_ledger")
# Tables that do not exist yet in a new installation.
STATE_TABLES = (
    "sales_ledger",
    "delivery_errors",
    "store_payments",
    "tender_map",
    "daily_invoices",
)
# Internal tables that reference a transaction by its unposted lines' key, excluding reply tables.
REQUEST_STATE_TABLES = (
    "outbox",
    "dispatched",
    "under_review",
    "document_worklist",
    "sales_documents",
    "acceptances",
)


def evolve_tables(books: Books, settings: Settings) -> DataFrame:
    """Migrate the ledgers to the current schema and create missing state tables as empty tables.

    History tables in an older state folder are rewritten in the current layout, so that routine
    runs can skip their data. Returns the union of the stored ledgers with a `source` column.
    """
    ledgers = {table: books[table] for table in LEDGER_TABLES if books.has(table)}
    created = {
        table: schemas.create_empty_table(books.spark, table)
        for table in STATE_TABLES
        if not books.has(table)
    }
    history = {table: books[table] for table in books.plain_tables()}
    if (recorded := history.get("recorded_replies")) is not None:
        history["recorded_replies"] = recorded.withColumn(
            "stem", answers.request_key_prefix()
        )
    tables = {**ledgers, **created, **history}
    counters = [
        counter_increments("rows", df, lit(table)) for table, df in tables.items()
    ]
    finish(books, "evolve_tables", settings, counters, replace=tables)
    current = books.ledger().withColumn("source", lit("sales_ledger"))
    if "legacy_ledger" not in ledgers:
        return current
    return current.unionByName(
        books["legacy_ledger"].withColumn("source", lit("legacy_ledger"))
    )


def backfill_doc_entry(books: Books, settings: Settings) -> DataFrame:
    """Backfill entry ids from document numbers; log counts of numbers and return the lines."""
    lines = materialize(
        repairs.backfill_doc_entry(books.ledger(), books["erp_documents"])
    )
    doc_num_counter = counter_increments(
        "numbers", lines.select("doc_num", "status").distinct(), "status"
    )
    ledger_tables = _apply_ledger_changes(books, lines.select("ledger_id", "doc_entry"))
    finish(
        books, "backfill_doc_entry", settings, [doc_num_counter], replace=ledger_tables
    )
    return lines


def backfill_ticket_no(books: Books, settings: Settings) -> DataFrame:
    """Backfill ticket numbers from the POS and return the lines that lacked one."""
    lines = repairs.backfill_ticket_no(books.ledger(), books["pos_lines"])
    return _backfill_column(books, "backfill_ticket_no", settings, lines, "ticket_no")


def backfill_duty_type(books: Books, settings: Settings) -> DataFrame:
    """Backfill `duty_type`, adding the column if needed, and return the lines that lacked it."""
    lines = repairs.backfill_duty_type(books.ledger(), books["pos_lines"])
    return _backfill_column(books, "backfill_duty_type", settings, lines, "duty_type")


def backfill_sales_tax(books: Books, settings: Settings) -> DataFrame:
    """Backfill `sales_tax`, adding the column if needed, and return the lines that lacked it."""
    lines = repairs.backfill_sales_tax(books.ledger(), books["pos_lines"])
    return _backfill_column(books, "backfill_sales_tax", settings, lines, "sales_tax")


def repair_duty_type(books: Books, settings: Settings) -> DataFrame:
    """Overwrite `duty_type` with the POS values and log the resulting distribution."""
    ledger = books.ledger()
    lines = materialize(repairs.repair_duty_type(ledger, books["pos_lines"]))
    corrections = lines.filter(col("status") == "corrected").select(
        "ledger_id", "duty_type"
    )
    distribution = repairs.duty_distribution(apply_changes(ledger, corrections))
    label = format_string("%s item in %s transaction", "duty_type", "trans_type")
    counters = [
        counter_increments("lines", lines, "status"),
        counter_increments("distribution", distribution, label, "line_count"),
    ]
    tables = _apply_ledger_changes(books, corrections)
    finish(books, "repair_duty_type", settings, counters, replace=tables)
    return lines


def rekey_transactions(books: Books, settings: Settings) -> DataFrame:
    """Strip the site prefix from transaction keys in all tables, in a single commit.

    An open request keeps its id and takes the new key of its own lines, even if posted lines with
    the same old key get a different one. The old key is stored as an alias, so the reply updates
    those lines whichever key it references. Transactions that would merge or split while a request
    is open are postponed: rerun this job once the reply is recorded.

    Logs the changed row count per table and a sample of keys. Returns the changes per key to the
    ledger, quarantine and payments.
    """
    ledger, conflicts = books.ledger(), None
    changes = repairs.compute_key_changes(ledger)
    unposted_changes = repairs.compute_key_changes(
        books["sales_ledger"].filter(is_unposted())
    )
    counters = []
    if books.folders("outbox"):
        conflicts = materialize(
            repairs.find_rekey_conflicts(materialize(unposted_changes), books["outbox"])
        )
        join_key = {"txn_key": col("old_key")}
        changes, unposted_changes = (
            anti_join(df, conflicts, join_key) for df in (changes, unposted_changes)
        )
        counters.append(counter_increments("transactions", conflicts, lit("postponed")))
    changes, aliases = run_concurrently(
        books.spark,
        partial(materialize, changes),
        partial(materialize, repairs.get_key_aliases(unposted_changes)),
    )

    report_tables = {
        table: books[table] for table in ("delivery_errors", "store_payments")
    }
    report = repairs.build_rekey_report(changes, report_tables)
    # Posted lines can share an old key with unposted ones and still get a different new key.
    request_changes = anti_join(changes, unposted_changes, ["old_key"]).unionByName(
        unposted_changes
    )
    changes_by_table = dict.fromkeys([*report_tables, "streamed_transactions"], changes)
    changes_by_table |= dict.fromkeys(REQUEST_STATE_TABLES, request_changes)
    tables = {
        table: repairs.rekey_ledger(books[table], conflicts)
        for table in books.ledger_tables()
    }
    for table in filter(books.folders, changes_by_table):
        tables[table] = repairs.rekey_dependent_table(
            books[table], changes_by_table[table]
        )
    tables["key_aliases"] = upsert(
        books["key_aliases"], aliases, ["old_key", "new_key"]
    )
    if books.folders("recorded_replies"):
        recorded = repairs.rekey_dependent_table(
            books["recorded_replies"], request_changes
        )
        tables["recorded_replies"] = recorded.withColumn(
            "stem", answers.request_key_prefix()
        )
        tables["reply_inbox"] = answers.apply_key_aliases(books["reply_inbox"], aliases)
    sample = repairs.sample_keys(repairs.rekey_ledger(ledger, conflicts))
    counters += [
        counter_increments("rows_changed", report, "table_name", "row_count"),
        counter_increments("sample", sample, to_json(struct("*"))),
    ]
    finish(
        books,
        "rekey_transactions",
        settings,
        counters,
        tables,
        along=ChangeSet(notes=RESET_LOAD_STATE),
    )
    return report


def upgrade_legacy_ledger(books: Books, settings: Settings) -> DataFrame:
    """Apply every migration and backfill to the legacy ledger in one pass, and return it.

    No repair reads a column that another writes, so all of them start from the same input.
    """
    legacy = books["legacy_ledger"]
    pos_lines = books["pos_lines"]
    pos_lines = materialize(repairs.prefilter_pos_lines(legacy, pos_lines))
    backfills = {
        "duty_type": repairs.backfill_duty_type(legacy, pos_lines),
        "sales_tax": repairs.backfill_sales_tax(legacy, pos_lines),
        "ticket_no": repairs.backfill_ticket_no(legacy, pos_lines),
        "doc_entry": repairs.backfill_doc_entry(legacy, books["erp_documents"]),
    }
    upgraded = repairs.rekey_ledger(legacy)
    for column, lines in backfills.items():
        upgraded = apply_changes(upgraded, lines.select("ledger_id", column))
    upgraded, expected_count = run_concurrently(
        books.spark, partial(materialize, upgraded), legacy.count
    )
    if upgraded.count() != expected_count:
        raise RuntimeError(
            "the upgrade would change the ledger's row count; nothing was stored"
        )
    counters = [
        counter_increments(
            "unfilled", upgraded.filter(_is_null_or_empty(name)), lit(name)
        )
        for name in backfills
    ]
    counters.append(zero_counters(books.spark, {"unfilled": list(backfills)}))
    finish(
        books,
        "upgrade_legacy_ledger",
        settings,
        counters,
        replace={"legacy_ledger": upgraded},
    )
    return books["legacy_ledger"]


def archive_ledger(books: Books, settings: Settings) -> DataFrame:
    """Move completed transactions from the live ledger to the append-only archive and return them.

    Sync and recording jobs archive incrementally. This job handles a ledger with a long history,
    range-partitioning it so that each file covers a short period. A transaction is complete if it
    has no unposted lines and no errors.
    """
    live_ledger = books["sales_ledger"]
    unposted = live_ledger.filter(is_unposted())
    errors = books["delivery_errors"]
    open_keys = materialize(
        unposted.select("txn_key").union(errors.select("txn_key")).distinct()
    )
    completed = anti_join(live_ledger, open_keys, ["txn_key"])
    finish(
        books,
        "archive_ledger",
        settings,
        [counter_increments("lines", completed, lit("archived"))],
        replace={"sales_ledger": semi_join(live_ledger, open_keys, ["txn_key"])},
        append={"ledger_archive": completed.repartitionByRange("sold_at", "ledger_id")},
    )
    return completed


def forget_screening(books: Books, _: Settings) -> None:
    """Reset the load checkpoint to force a full load. Required after deleting ledger lines."""
    books.commit(notes=RESET_LOAD_STATE)


def _backfill_column(
    books: Books, job: str, settings: Settings, lines: DataFrame, column: str
) -> DataFrame:
    lines = materialize(lines)
    updates = lines.select("ledger_id", column)
    ledger_tables = {
        table: apply_changes_where(books[table], _is_null_or_empty(column), updates)
        for table in books.ledger_tables()
    }
    finish(
        books,
        job,
        settings,
        [counter_increments("lines", lines, "status")],
        replace=ledger_tables,
    )
    return lines


def _apply_ledger_changes(books: Books, changes: DataFrame) -> Tables:
    return {
        table: apply_changes(books[table], changes) for table in books.ledger_tables()
    }


def _is_null_or_empty(column: str) -> Column:
    return null_to_empty(col(column).cast("string")) == ""
