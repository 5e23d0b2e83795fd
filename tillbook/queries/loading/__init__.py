"""Ingestion queries that load POS data into the ledger using the store map."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions import pos
from tillbook.operators import ingest, tills
from tillbook.operators.keyed import lookup_join
from tillbook.plans import sync
from tillbook.queries import QUARTER_END_SETTINGS
from tillbook.settings import Settings
from tillbook.sources.books import Books

BATCH_SIZE = 500

_POS_LINE_COLUMNS = [
    *pos.POS_LINE_ID,
    "store",
    "drawer",
    "seq",
    "line_no",
    "sold_at",
    "trans_type",
    "sku",
]


def eligible_pos_lines(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Return eligible POS lines with their duty type and whether the duty rule excludes them."""
    return ingest.filter_eligible_lines(
        Books(spark, data_dir)["pos_lines"], settings
    ).select(
        *_POS_LINE_COLUMNS,
        "qty",
        "amount",
        pos.item_duty().alias("duty_type"),
        pos.violates_duty_rule(settings).alias("is_excluded"),
    )


def unseen_pos_lines(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Return eligible POS lines not yet in the ledger, with their account if one is mapped."""
    books = Books(spark, data_dir)
    unloaded_lines = ingest.get_unloaded_lines(
        books["pos_lines"], books.ledger(), settings
    ).select(*_POS_LINE_COLUMNS)
    accounts = tills.get_till_accounts(
        books["store_map"], "card_code", "company_id", "branch_id"
    )
    return lookup_join(unloaded_lines, accounts, tills.till_join_key("trans_type"))


def oldest_batch(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Return one batch of the oldest eligible POS lines."""
    batch_size = settings.batch_size or BATCH_SIZE
    return ingest.get_oldest_batch(
        Books(spark, data_dir)["pos_lines"], batch_size, settings
    )


def classify_pos_lines(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Label each POS line as loadable or with the first reason it would be skipped."""
    books = Books(spark, data_dir)
    return ingest.classify_lines(
        books["pos_lines"], books.ledger(), books["store_map"], settings
    )


def ingest_pos_lines(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Load the new POS lines into the ledger and return them."""
    return sync.ingest_pos_lines(Books(spark, data_dir), settings).select(
        "txn_key",
        "line_no",
        "company_id",
        "is_return",
        "store",
        "drawer",
        "seq",
        "sold_at",
        "sku",
        "qty",
        "list_price",
        "amount",
        "trans_type",
        "duty_type",
        "sales_tax",
        "ticket_no",
        "return_ticket",
        "return_drawer",
    )


def resolve_store_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account and branch per till and duty type, flagging conflicting mappings."""
    return tills.resolve_store_map(Books(spark, data_dir)["store_map"])


def warehouse_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate warehouses per till and duty type, ranked by priority."""
    return tills.get_warehouse_priorities(Books(spark, data_dir)["store_map"])
