"""Migrations, backfills and their validation queries."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.ledger import LINE_KEY
from tillbook.operators import repairs
from tillbook.plans import maintenance
from tillbook.queries import QUARTER_END_SETTINGS
from tillbook.settings import Settings
from tillbook.sources.books import Books


def evolve_tables(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Rewrite the legacy and current ledgers with the current schema and return their union."""
    return maintenance.evolve_tables(Books(spark, data_dir), settings).select(
        "source",
        "ledger_id",
        *LINE_KEY,
        "sold_at",
        "amount",
        "doc_num",
        "ticket_no",
        "doc_entry",
        "duty_type",
        "sales_tax",
    )


def doc_entry_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from delivery and return document numbers to entry IDs."""
    return repairs.build_doc_entry_index(Books(spark, data_dir)["erp_documents"])


def backfill_doc_entry(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Backfill missing entry IDs and return one row per line of each affected document number."""
    return maintenance.backfill_doc_entry(Books(spark, data_dir), settings)


def backfill_ticket_no(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Backfill ticket numbers and return one row per line that was missing one."""
    return maintenance.backfill_ticket_no(Books(spark, data_dir), settings)


def backfill_duty_type(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Backfill duty types and return one row per line that was missing one."""
    return maintenance.backfill_duty_type(Books(spark, data_dir), settings)


def repair_duty_type(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Overwrite duty types with the POS values and return one row per ledger line."""
    return maintenance.repair_duty_type(Books(spark, data_dir), settings)


def backfill_sales_tax(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Backfill transaction-level sales tax and return one row per line that was missing it."""
    return maintenance.backfill_sales_tax(Books(spark, data_dir), settings)


def rekey_transactions(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Rebuild transaction keys and return one row per table and changed key."""
    return maintenance.rekey_transactions(Books(spark, data_dir), settings)


def ledger_key_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored keys and key components of the first ledger lines, to verify a key migration."""
    return repairs.sample_keys(Books(spark, data_dir).ledger())


def upgrade_legacy_ledger(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Apply all migrations to the legacy ledger and return the columns they populate."""
    return maintenance.upgrade_legacy_ledger(Books(spark, data_dir), settings).select(
        "ledger_id", *LINE_KEY, "duty_type", "sales_tax", "ticket_no", "doc_entry"
    )


def archive_ledger(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Move completed transactions to the archive and return one row per archived line."""
    archived = maintenance.archive_ledger(Books(spark, data_dir), settings)
    return archived.select("ledger_id", *LINE_KEY, "sold_at", "doc_num")


def duplicate_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ledger lines with the recommended action for each copy."""
    return repairs.find_duplicate_lines(Books(spark, data_dir).ledger())


def duty_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ledger lines by duty type and transaction type."""
    return repairs.duty_distribution(Books(spark, data_dir).ledger())
