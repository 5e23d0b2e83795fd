"""Column expressions for point-of-sale (POS) lines."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, upper, when

from tillbook.functions.money import AMOUNT_TYPE, null_to_zero
from tillbook.functions.text import WHITESPACE, normalize_code, has_text, null_to_empty
from tillbook.settings import Settings

# Deduplication key: rows with the same values in these columns are duplicates of one POS line.
POS_LINE_ID = ["transaction_id", "item_line_id"]


def pos_key() -> Column:
    """Build the ERP transaction key by concatenating store, drawer and seq with no separator."""
    return concat("store", "drawer", col("seq").cast("string"))


def ticket_number() -> Column:
    """Build the printed ticket number by concatenating site, drawer and ticket with no separator."""
    return concat("site", "drawer", col("ticket").cast("string"))


def ticket_tax() -> Column:
    """Return the signed ticket-level sales tax (repeated on each line), or 0 if a total is null."""
    return null_to_zero(col("grand_amount") - col("net_amount")).cast(AMOUNT_TYPE)


def is_sale() -> Column:
    """True for a line that records an item sale."""
    return upper("item_action").eqNullSafe("SELL")


def is_refund() -> Column:
    """True for a line that records an item return."""
    return upper("item_action").eqNullSafe("RETURN")


def item_duty() -> Column:
    """Return DF for items marked duty free and DP for all others, including unmarked items."""
    return when(upper("item_duty").isin("DUTYFREE", "DF"), "DF").otherwise("DP")


def is_fee(settings: Settings) -> Column:
    """True for a fee line, which is posted as a document charge instead of a document line."""
    return _sku_in([settings.fee_sku] if settings.fee_sku else [])


def is_service(settings: Settings) -> Column:
    """True for a service line, which is delivered without a stock check."""
    return _sku_in(list(settings.service_skus))


def is_goods(settings: Settings) -> Column:
    """True for a line that affects stock, i.e. neither a fee nor a service."""
    return ~_sku_in([sku for sku in (settings.fee_sku, *settings.service_skus) if sku])


def eligibility_checks(settings: Settings) -> dict[str, Column]:
    """Return the ordered checks that an eligible line must pass, keyed by failure reason."""
    return {
        "other_view": upper("view_type").eqNullSafe(settings.view_type.upper()),
        "other_action": is_sale() | is_refund(),
        "no_sku": has_text("sku"),
        "no_store": has_text("store"),
        "no_category": has_text("txn_category"),
    }


def violates_duty_rule(settings: Settings) -> Column:
    """True for a duty-free item on a duty-paid ticket, which must not be posted. Fees are exempt."""
    return (upper("trans_type") == "DP") & (item_duty() == "DF") & ~is_fee(settings)


def _sku_in(skus: list[str]) -> Column:
    return normalize_code(null_to_empty("sku")).isin(
        [sku.strip(WHITESPACE).upper() for sku in skus]
    )
