"""Read-only reporting and reconciliation queries."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import answers
from tillbook.queries import QUARTER_END_SETTINGS
from tillbook.reports import pos_quality, reconciliation, returns, sales
from tillbook.settings import Settings
from tillbook.sources.books import Books

TOP_SKU_COUNT = 10
SAMPLE_SIZE_PER_STRATUM = 20


def daily_sales_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Aggregate sales, returns and levies by company, store and day, with subtotals."""
    return sales.daily_sales_rollup(Books(spark, data_dir).ledger(), settings)


def line_tax_report(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Aggregate the taxable base and tax by company, month, type and tax code."""
    return sales.line_tax_report(Books(spark, data_dir).ledger(), settings)


def top_skus_per_store(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Return the best-selling SKUs for each store."""
    return sales.top_skus_per_store(
        Books(spark, data_dir).ledger(), TOP_SKU_COUNT, settings
    )


def warehouse_movements(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Return the daily stock movements from posted documents."""
    return sales.warehouse_movements(Books(spark, data_dir).ledger(), settings)


def till_cash_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected end-of-day balance for each till."""
    books = Books(spark, data_dir)
    return sales.till_cash_up(books["pos_tenders"], books["tender_map"])


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of posted transactions."""
    return sales.audit_sample(Books(spark, data_dir).ledger(), SAMPLE_SIZE_PER_STRATUM)


def pos_ledger_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Return the sale lines that differ between the POS and the ledger."""
    books = Books(spark, data_dir)
    return reconciliation.reconcile_pos_with_ledger(
        books["pos_lines"], books.ledger(), settings
    )


def ledger_erp_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Reconcile each delivery and return between the ledger and the ERP."""
    books = Books(spark, data_dir)
    return reconciliation.reconcile_ledger_with_erp(
        books.ledger(), books["erp_documents"], settings
    )


def tender_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the POS tickets whose tenders do not match the amount due."""
    books = Books(spark, data_dir)
    return reconciliation.tender_balance(books["pos_lines"], books["pos_tenders"])


def invoice_payment_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variance between payments received and sales per account and day."""
    books = Books(spark, data_dir)
    return reconciliation.invoice_payment_variance(
        books.ledger(),
        books["store_map"],
        books["store_payments"],
        books["daily_invoices"],
    )


def state_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return integrity violations in the state tables caused by crashes or manual edits."""
    books = Books(spark, data_dir)
    return reconciliation.state_integrity(
        books.ledger(), books["delivery_errors"], books["store_payments"]
    )


def double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate documents created by requests that the ERP accepted more than once."""
    return answers.double_postings(Books(spark, data_dir)["erp_responses"])


def validate_pos_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the POS tickets whose totals do not match their lines."""
    return pos_quality.validate_totals(Books(spark, data_dir)["pos_lines"])


def transaction_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys shared by more than one ticket."""
    return pos_quality.find_key_collisions(Books(spark, data_dir)["pos_lines"])


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing transaction sequence numbers for each till."""
    books = Books(spark, data_dir)
    return pos_quality.sequence_gaps(books["pos_lines"], books.ledger())


def match_returns(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Match each returned line to the original sale referenced by its receipt."""
    books = Books(spark, data_dir)
    return returns.match_returns(books.ledger(), books["pos_lines"], settings)


def exchange_chains(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Trace each return or exchange back to the original purchase."""
    return returns.exchange_chains(Books(spark, data_dir)["pos_lines"], settings)


def refund_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Score each store's daily refund count against its baseline refund rate."""
    return returns.refund_anomalies(Books(spark, data_dir)["pos_lines"], settings)
