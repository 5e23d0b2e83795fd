"""Queries that post pending ledger lines as deliveries and returns and process the ERP responses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tillbook.functions.ledger import LINE_KEY
from tillbook.functions.pos import is_fee
from tillbook.operators import allocation, transfers
from tillbook.plans import late_lines, sync
from tillbook.plans.posting import post_against_stock
from tillbook.queries import QUARTER_END_SETTINGS
from tillbook.queries.loading import BATCH_SIZE
from tillbook.settings import Settings
from tillbook.sources import erp, schemas
from tillbook.sources.books import Books


def sync_sales(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Run a full sync and return one row per transaction evaluated."""
    return sync.sync_sales(Books(spark, data_dir), settings)


def sync_running_stock(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Run a full sync, checking each transaction against the stock remaining after earlier ones."""
    return sync.sync_running_stock(Books(spark, data_dir), settings)


def run_summary(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Return sync counts by stage and outcome."""
    return sync.preview_sync(Books(spark, data_dir), settings)


def stock_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available quantity per SKU and warehouse."""
    return erp.stock_availability(Books(spark, data_dir)["erp_stock"])


def pending_lines(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Return the ledger lines that the next sync will try to post, as the sync reads them."""
    return sync.read_pending_lines(Books(spark, data_dir)).select(
        "ledger_id",
        *LINE_KEY,
        "sku",
        "trans_type",
        "duty_type",
        "sales_tax",
        "tax_code",
        "ticket_no",
        is_fee(settings).alias("is_fee"),
    )


def transaction_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one header row per pending transaction."""
    books = Books(spark, data_dir)
    return allocation.build_transaction_headers(
        sync.read_pending_lines(books), books["store_map"]
    ).select(
        "txn_key",
        "doc_kind",
        "store",
        "drawer",
        "business_date",
        "trans_type",
        "ticket_no",
        "sales_tax",
        "card_code",
        "branch_id",
        "line_count",
        "is_mixed",
    )


def allocate_warehouses(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Return the warehouse allocated to each pending line and the rule that selected it."""
    return (
        sync.allocate_pending(Books(spark, data_dir), settings)
        .filter(isnotnull("rule"))
        .select("ledger_id", *LINE_KEY, "rule", col("chosen").alias("warehouse"))
    )


def transaction_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Return each pending transaction's outcome: ready to post or why it is blocked."""
    allocated = sync.allocate_pending(Books(spark, data_dir), settings)
    return allocation.compute_transaction_outcomes(
        allocated, "doc_kind", "business_date", "card_code"
    )


def write_outbox(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Write one JSON request per ready transaction to the outbox and return them as read back."""
    return sync.write_outbox(Books(spark, data_dir), settings)


def save_warehouses(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Save the automatic warehouse allocations and return one row per unposted line."""
    return sync.save_warehouses(Books(spark, data_dir), settings)


def route_errors(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Flag and quarantine lines that cannot be posted and return one row per flagged line."""
    return sync.route_errors(Books(spark, data_dir), settings)


def recheck_stock(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Release quarantined lines that now have enough stock and return one row per line checked."""
    return sync.recheck_stock(Books(spark, data_dir), settings)


def release_posting_errors(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Release transactions rejected by the ERP and return one row per quarantined transaction."""
    return sync.release_posting_errors(Books(spark, data_dir), settings)


def parse_post_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ERP response into document IDs or an error message."""
    responses = erp.read_replies(Books(spark, data_dir)["erp_responses"])
    return responses.select(
        "response_id", "doc_kind", "succeeded", "doc_entry", "doc_num", "error"
    ).distinct()


def stock_shortfall(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Return each warehouse's shortfall for the lines quarantined for insufficient stock."""
    return transfers.stock_shortfall(
        *_load_shortage_inputs(Books(spark, data_dir)), settings
    )


def stock_transfer_plan(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Plan warehouse transfers that unblock quarantined transactions and their daily invoices."""
    return transfers.plan_transfers(
        *_load_shortage_inputs(Books(spark, data_dir)), settings
    )


def _load_shortage_inputs(
    books: Books,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    stock = erp.stock_availability(books["erp_stock"])
    return books["delivery_errors"], books["sales_ledger"], books["store_map"], stock
