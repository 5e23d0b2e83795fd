"""Column expressions and constants for the ledger, quarantine and invoice register tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    struct,
    upper,
    when,
)

from tillbook.functions.text import as_column, first_matching_label

# Sentinel doc_num for a line or register row that failed to post and will be retried.
FAILED_DOC_NUM = -1
# Sentinel doc_num and doc_entry for a fee-only transaction, which produces no document.
FEE_ONLY_DOC_NUM = -2
FEE_ONLY_ENTRY = 0
# Sentinel doc_entry that accountants set manually to exclude a document from invoicing.
NEVER_INVOICE = 99999999

# Quarantine message prefix for each error class. Stored messages depend on these exact strings.
ERROR_TAGS = {
    "unmapped": "[Sin Mapeo]",
    "no_stock": "[Insufficient Inventory]",
    "rejected": "[ERP Error]",
}

LINE_KEY = ["txn_key", "line_no"]
LINE_ORDER = ["sold_at", "txn_key", "line_no", "ledger_id"]
DAY_KEY = ["card_code", "business_date", "trans_type"]


def is_posted() -> Column:
    """True for a line or register row that has been posted to the ERP."""
    return col("doc_num") > 0


def is_unposted() -> Column:
    """True for a line whose posting was never attempted or has failed."""
    return isnull("doc_num") | (col("doc_num") == FAILED_DOC_NUM)


def is_invoiceable() -> Column:
    """True for a posted line whose document can be referenced by an invoice."""
    return is_posted() & (col("doc_entry") != NEVER_INVOICE)


def line_type() -> Column:
    """Return the line's transaction type, defaulting to duty free for legacy rows without one."""
    return coalesce("trans_type", lit("DF"))


def line_duty() -> Column:
    """Return the line's duty type, falling back to the transaction type for legacy rows."""
    return coalesce("duty_type", line_type())


def document_kind(is_return: Column | str = "is_return") -> Column:
    """Return the ERP document type for a transaction: return or delivery."""
    return when(as_column(is_return), "return").otherwise("delivery")


def duty_label(trans_type: Column | str) -> Column:
    """Map a transaction type to the label used on ERP documents."""
    return when(upper(trans_type) == "DP", "Duty Paid").otherwise("Duty Free")


def first_line(*columns: Column | str, where: Column | None = None) -> Column:
    """Aggregate a group to its first line, as a struct of the `LINE_ORDER` fields and `columns`.

    The structs sort by `LINE_ORDER`, so they can be rolled up to a coarser grain with `min`.
    """
    line = struct(*LINE_ORDER, *columns)
    return F.min(line if where is None else when(where, line))


def error_class() -> Column:
    """Derive a quarantine row's error class from its message prefix."""
    cases = [(col("message").startswith(tag), name) for name, tag in ERROR_TAGS.items()]
    return first_matching_label(*cases, otherwise="other")


def error_message(class_name: str, detail: Column | str) -> Column:
    """Build a quarantine message prefixed with the tag of the given error class."""
    return concat(lit(f"{ERROR_TAGS[class_name]} "), detail)
