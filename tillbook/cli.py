"""The command line: run a job, follow a stream, or get a report."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tillbook.functions.dates import run_time
from tillbook.functions.ledger import ERROR_TAGS
from tillbook.plans import (
    close,
    exchange,
    invoicing,
    late_lines,
    maintenance,
    recording,
    sync,
)
from tillbook.plans.loading import INHERITED_ID_KEY, RESET_LOAD_STATE
from tillbook.plans.posting import post_against_stock
from tillbook.plans.stock import held_stock
from tillbook.queries.catalog import get_all_queries
from tillbook.session import build_session
from tillbook.settings import Settings
from tillbook.sources import extracts, schemas
from tillbook.sources.books import Books
from tillbook.sources.database import DatabaseTable, read_database
from tillbook.sources.scratch import scratch_scope
from tillbook.streaming import replies, sales
from tillbook.streaming.feeds import Feed

# Maximum consecutive rounds with nothing accepted before a close stops retrying rejected requests.
MAX_RETRIES = 8

JOBS = {
    job.__name__: job
    for job in (
        sync.sync_sales,
        sync.sync_running_stock,
        sync.ingest_pos_lines,
        sync.recheck_stock,
        sync.release_posting_errors,
        recording.record_document_results,
        recording.resume_sync,
        recording.recover_half_posted,
        invoicing.invoice_days,
        invoicing.bill_stranded_documents,
        invoicing.load_payments,
        invoicing.pay_new_invoices,
        invoicing.settle_unpaid,
        recording.record_invoice_results,
        recording.record_payments,
        recording.resume_invoicing,
        maintenance.evolve_tables,
        maintenance.backfill_doc_entry,
        maintenance.backfill_ticket_no,
        maintenance.backfill_duty_type,
        maintenance.backfill_sales_tax,
        maintenance.repair_duty_type,
        maintenance.rekey_transactions,
        maintenance.upgrade_legacy_ledger,
        maintenance.archive_ledger,
        maintenance.forget_screening,
    )
}

# Maps each stream name to its streaming job and input tables.
STREAMS = {
    "ingest_lines": (sales.ingest_lines, ["pos_lines"]),
    "load_payments": (sales.load_payments, ["pos_tenders"]),
    "total_store_days": (sales.total_store_days, ["pos_lines"]),
    "pair_tenders": (sales.pair_tenders, ["pos_lines", "pos_tenders"]),
    "track_requests": (replies.track_requests, ["erp_responses"]),
    "announce_closed_days": (replies.announce_closed_days, ["erp_responses"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and clean up its intermediate tables on exit."""
    args = _build_parser().parse_args(argv)
    overrides = {field.name: getattr(args, field.name) for field in fields(Settings)}
    settings = Settings(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in overrides.items()
            if value is not None
        }
    )
    spark = build_session()
    with scratch_scope(spark):
        args.handler(spark, args, settings)


def _run(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    books = Books(spark, args.source, args.state)
    for job in args.jobs:
        JOBS[job](books, settings)
    log_df = books["run_log"].filter(col("run_at") == run_time(settings))
    log_df = log_df.filter(col("job").isin(args.jobs))
    log_df.orderBy("job", "stage", "outcome").show(200, truncate=False)


def _outbox(spark: SparkSession, args: argparse.Namespace, _: Settings) -> None:
    requests_df = exchange.to_send(
        Books(spark, args.source, args.state), args.worklists_only
    )
    requests_df.write.partitionBy("endpoint").json(args.output)


def _release(spark: SparkSession, args: argparse.Namespace, _: Settings) -> None:
    reviewed_df = spark.createDataFrame(
        [(key,) for key in args.txn_keys], "txn_key string"
    )
    recording.release_reviewed(Books(spark, args.source, args.state), reviewed_df)


def _query(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    query = get_all_queries()[args.name]
    result_df = query(spark, args.source, **_settings_kwargs(query, settings))
    if args.output:
        result_df.write.format(args.format).option("header", True).save(args.output)
    else:
        result_df.show(truncate=60)


def _stream(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    job, tables = STREAMS[args.name]
    feeds = [
        Feed(table, f"{args.feeds}/{table}", args.files_per_batch) for table in tables
    ]
    books = Books(spark, args.source, args.state)
    job(
        books, *feeds, **_settings_kwargs(job, settings), every=args.every
    ).awaitTermination()


def _close(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    books = Books(spark, args.source, args.state)
    gateway = _load_gateway(books, args)
    clock = settings.running_clock()
    max_retries = args.patience or None
    days_df = close.daily_close(
        books, settings, gateway, clock, max_retries, args.running_stock
    )
    days_df.groupBy("stage", "waits_for").count().orderBy("stage", "waits_for").show(
        200
    )


def _post(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    books = Books(spark, args.source, args.state)
    gateway = _load_gateway(books, args)
    clock = settings.running_clock()
    sent_df = post_against_stock(books, settings, gateway, clock, args.backlog_only)
    sent_df.groupBy("doc_kind", "reply").agg(F.sum("qty").alias("units")).show()


def _held(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    reserved_df = held_stock(Books(spark, args.source, args.state), settings)
    reserved_df.orderBy(desc("units"), "sku", "warehouse").show(200)


def _late_lines(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    books = Books(spark, args.source, args.state)
    sent_df = late_lines.post_late_lines(books, settings, _load_gateway(books, args))
    sent_df.groupBy("outcome").count().orderBy("outcome").show()


def _load_gateway(books: Books, args: argparse.Namespace) -> exchange.Gateway:
    return resolve_name(args.gateway)(books)


def _import_table(spark: SparkSession, args: argparse.Namespace, _: Settings) -> None:
    source = DatabaseTable(
        **json.loads(Path(args.connection).read_text(encoding="utf-8"))
    )
    df = read_database(spark, args.table, source)
    # Reset the load state: every line of an imported ledger is inherited, regardless of prior loads.
    metadata = (
        {INHERITED_ID_KEY: None, **RESET_LOAD_STATE}
        if args.table == "sales_ledger"
        else {}
    )
    truncated = {"ledger_archive": df.limit(0)} if args.table == "sales_ledger" else {}
    Books(spark, args.source, args.state).commit(
        {args.table: df, **truncated}, notes=metadata
    )


def _import_extracts(
    spark: SparkSession, args: argparse.Namespace, _: Settings
) -> None:
    records_df = extracts.load_extracts(spark, args.folder, args.target, args.exported)
    loaded_df = records_df.filter(col("status") == "loaded")
    Books(spark, args.source, args.state).commit(append={"pos_lines": loaded_df})
    records_df.groupBy("status").count().show()


def _settings_kwargs(func: Callable, settings: Settings) -> dict[str, Settings]:
    return (
        {"settings": settings}
        if "settings" in inspect.signature(func).parameters
        else {}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tillbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(handler=handler)
        subparser.add_argument(
            "--source", required=True, help="folder of source tables, or a state"
        )
        if handler is not _query:
            subparser.add_argument(
                "--state", required=True, help="folder that changes are kept in"
            )
        _add_settings_arguments(subparser)
        return subparser

    def add_modes(
        subparser: argparse.ArgumentParser, default_job: str, flags: dict[str, str]
    ) -> None:
        group = subparser.add_mutually_exclusive_group()
        for flag, job in flags.items():
            group.add_argument(
                flag, dest="jobs", action="store_const", const=[job], help=job
            )
        subparser.set_defaults(jobs=[default_job])

    sync_modes = {
        "--running-stock": "sync_running_stock",
        "--ingest-only": "ingest_pos_lines",
        "--backfill-entries": "backfill_doc_entry",
        "--backfill-tickets": "backfill_ticket_no",
    }
    add_modes(
        add_command("sync", _run, "queue deliveries and returns"),
        "sync_sales",
        sync_modes,
    )
    invoice_modes = {
        "--payments-only": "load_payments",
        "--catch-up": "bill_stranded_documents",
    }
    add_modes(
        add_command("invoice", _run, "queue invoices and payments"),
        "invoice_days",
        invoice_modes,
    )

    run_cmd = add_command("run", _run, "run jobs by name, one after another")
    run_cmd.add_argument(
        "jobs", nargs="+", choices=JOBS, metavar="JOB", help=", ".join(JOBS)
    )

    outbox_cmd = add_command(
        "outbox", _outbox, "export the requests that still await an answer"
    )
    outbox_cmd.add_argument(
        "--output", required=True, help="new folder, with a subfolder per endpoint"
    )
    outbox_cmd.add_argument(
        "--worklists-only", action="store_true", help="what a restart found safe"
    )

    release_cmd = add_command(
        "release", _release, "let transactions that are under review be sent"
    )
    release_cmd.add_argument("txn_keys", nargs="+", metavar="TXN_KEY")

    close_cmd = add_command(
        "close", _close, "post, invoice and pay through a gateway to the ERP"
    )
    help_text = "how many rounds in a row may get nothing accepted; 0 for no limit"
    close_cmd.add_argument("--patience", type=int, default=MAX_RETRIES, help=help_text)
    close_cmd.add_argument(
        "--running-stock", action="store_true", help="count the units promised"
    )
    post_cmd = add_command(
        "post", _post, "sync against running stock, send once and record the replies"
    )
    post_cmd.add_argument(
        "--backlog-only", action="store_true", help="load no POS lines"
    )
    add_command(
        "held", _held, "show the shelves with the most units held for open deliveries"
    )
    late_lines_cmd = add_command(
        "late-lines", _late_lines, "post lines that came after their transaction"
    )
    for subparser in (close_cmd, post_cmd, late_lines_cmd):
        help_text = "called with the books, it gives the gateway"
        subparser.add_argument(
            "--gateway", required=True, metavar="MODULE:NAME", help=help_text
        )

    query_names = sorted(get_all_queries())
    query_cmd = add_command(
        "query", _query, "get a report, or try a job without keeping its changes"
    )
    query_cmd.add_argument(
        "name", choices=query_names, metavar="NAME", help=", ".join(query_names)
    )
    query_cmd.add_argument(
        "--output", help="new folder for the result; without it, show some rows"
    )
    query_cmd.add_argument(
        "--format", default="parquet", choices=["parquet", "csv", "json"]
    )

    stream_cmd = add_command("stream", _stream, "follow arriving files")
    stream_cmd.add_argument("name", choices=STREAMS)
    stream_cmd.add_argument(
        "--feeds", required=True, help="folder with a subfolder per table"
    )
    stream_cmd.add_argument("--files-per-batch", type=int, default=Feed.files_per_batch)
    stream_cmd.add_argument(
        "--every", help='such as "1 minute"; without it, catch up and stop'
    )

    table_cmd = add_command(
        "import-table", _import_table, "replace a table by its copy in a database"
    )
    table_cmd.add_argument("table", choices=schemas.SOURCE_SCHEMAS)
    table_cmd.add_argument(
        "--connection", required=True, help="JSON file of DatabaseTable's fields"
    )

    extracts_cmd = add_command(
        "import-extracts", _import_extracts, "append CSV extracts to the POS lines"
    )
    extracts_cmd.add_argument("folder")
    extracts_cmd.add_argument(
        "--target", required=True, help="new folder for typed and damaged records"
    )
    extracts_cmd.add_argument(
        "--exported", required=True, type=int, help="how many records were sent"
    )
    return parser


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("settings", "described in tillbook.Settings")
    group.add_argument("--run-at", type=datetime.fromisoformat, default=datetime.now())
    group.add_argument("--as-of", type=date.fromisoformat)
    group.add_argument("--view-type")
    group.add_argument("--fee-sku")
    group.add_argument("--service-skus", nargs="*")
    group.add_argument("--days-back", type=int)
    group.add_argument("--tax-expense-code", type=int)
    group.add_argument("--fee-expense-code", type=int)
    group.add_argument("--retry-classes", nargs="*", choices=ERROR_TAGS)
    group.add_argument("--batch-size", type=int)
    group.add_argument("--strict-stock", action="store_true")
