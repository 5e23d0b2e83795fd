"""Billing queries that build invoices, credit notes and payments from posted documents and tenders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.ledger import DAY_KEY
from tillbook.operators import outbox
from tillbook.plans import invoicing
from tillbook.queries import QUARTER_END_SETTINGS
from tillbook.settings import Settings
from tillbook.sources import erp, schemas
from tillbook.sources.books import Books


def invoice_days(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Run the full invoicing pipeline and return one row per invoice or credit note evaluated."""
    return invoicing.invoice_days(Books(spark, data_dir), settings)


def pay_new_invoices(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Queue the first payment for invoices newly accepted by the ERP and return one row for each."""
    return invoicing.pay_new_invoices(Books(spark, data_dir), settings)


def bill_stranded_documents(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Bill open documents that no daily run covers and return one row per invoice or credit note."""
    return invoicing.bill_stranded_documents(Books(spark, data_dir), settings)


def load_payments(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Load new tenders in the date window into the payments table and return the inserted rows."""
    new_payments = invoicing.load_payments(Books(spark, data_dir), settings)
    return new_payments.select(
        "txn_key", "company_id", *schemas.TABLE_SCHEMAS["pos_tenders"]
    )


def open_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of posted deliveries and returns that can still be invoiced."""
    return erp.explode_open_document_lines(Books(spark, data_dir)["erp_documents"])


def build_invoices(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Queue one JSON request per complete invoice group and return the requests."""
    return invoicing.build_invoices(Books(spark, data_dir), settings)


def settle_unpaid(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Queue payments for unpaid invoices and return each invoice's status: ready or why it is blocked."""
    return invoicing.settle_unpaid(Books(spark, data_dir), settings).drop("entries")
