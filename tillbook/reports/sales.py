"""Sales, tax, till cash-up and stock movement reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    grouping,
    isnull,
    least,
    lit,
    row_number,
    sha2,
    trunc,
    upper,
    when,
)

from tillbook.functions.dates import sale_date
from tillbook.functions.ledger import (
    LINE_KEY,
    document_kind,
    first_line,
    is_posted,
    line_type,
)
from tillbook.functions.money import TOTAL_TYPE, line_tax, total
from tillbook.functions.pos import is_fee, is_goods
from tillbook.functions.text import first_matching_label, normalize_code, null_to_empty
from tillbook.operators.keyed import first_row_per_key, lookup_join
from tillbook.operators.payments import CHANGE, tender_accounts
from tillbook.settings import Settings


def daily_sales_rollup(ledger: DataFrame, settings: Settings) -> DataFrame:
    """Roll up sales, returns and fees by company, store and day, with a grand total.

    The `level` column identifies each row's aggregation level.
    """
    rollup_cols = ["company_id", "store", "business_date"]
    lines_df = _deduplicate_ledger_lines(
        ledger.withColumns({"business_date": sale_date(), "is_fee": is_fee(settings)}),
        *rollup_cols,
        "is_fee",
        "is_return",
        "amount",
    )
    is_fee_line = col("is_fee")
    is_return = col("is_return")
    transactions_df = lines_df.groupBy(*rollup_cols, "txn_key").agg(
        total(F.abs("amount"), where=~is_fee_line & ~is_return).alias("sold"),
        total(F.abs("amount"), where=~is_fee_line & is_return).alias("returned"),
        total("amount", where=is_fee_line).alias("fees"),
    )
    level = first_matching_label(
        (grouping("company_id") == 1, "total"),
        (grouping("store") == 1, "company"),
        (grouping("business_date") == 1, "store"),
        otherwise="day",
    )
    amount_cols = ["sold", "returned", "fees"]
    return (
        transactions_df.rollup(*rollup_cols)
        .agg(
            level.alias("level"),
            count_distinct("txn_key").alias("transactions"),
            *(total(name).alias(name) for name in amount_cols),
        )
        .select("level", *rollup_cols, "transactions", *amount_cols)
    )


def line_tax_report(ledger: DataFrame, settings: Settings) -> DataFrame:
    """Sum the taxable base and tax of posted lines by company, month, type and tax code."""
    return (
        ledger.filter(is_posted() & ~is_fee(settings))
        .groupBy(
            "company_id",
            trunc(sale_date(), "month").alias("month"),
            upper(line_type()).alias("trans_type"),
            null_to_empty("tax_code").alias("tax_code"),
        )
        .agg(
            count("*").alias("line_count"),
            total("amount_ex_tax").alias("base"),
            total(line_tax()).alias("line_tax"),
            total(line_tax(), where=col("is_return")).alias("refunded_tax"),
        )
    )


def top_skus_per_store(ledger: DataFrame, top_n: int, settings: Settings) -> DataFrame:
    """Return each store's `top_n` SKUs by revenue net of returns.

    Spark limits each task to `top_n` rows per store before the shuffle for the ranking window.
    """
    sign = when(col("is_return"), -1).otherwise(1)
    rank_window = Window.partitionBy("store").orderBy(desc("revenue"), "sku")
    return (
        _deduplicate_ledger_lines(ledger, "store", "sku", "is_return", "amount", "qty")
        .filter(is_goods(settings))
        .groupBy("store", "sku")
        .agg(
            total(F.abs("amount") * sign).alias("revenue"),
            total(F.abs("qty") * sign).alias("units"),
        )
        .select(
            "store",
            row_number().over(rank_window).alias("rank"),
            "sku",
            "revenue",
            "units",
        )
        .filter(col("rank") <= top_n)
    )


def warehouse_movements(ledger: DataFrame, settings: Settings) -> DataFrame:
    """Compute units issued and received per SKU, warehouse and day, with a running balance.

    The direction of a movement comes from the document, not the line's own `is_return` flag. The
    balance is computed over daily aggregates, so a window partition has at most one row per day.
    """
    document_key = ["txn_key", "doc_num"]
    posted_df = ledger.filter(is_posted())
    returns_df = (
        posted_df.groupBy(*document_key)
        .agg(first_line("is_return")["is_return"].alias("incoming"))
        .filter("incoming")
    )
    daily_df = (
        lookup_join(posted_df.filter(is_goods(settings)), returns_df, document_key)
        .groupBy(
            "sku",
            normalize_code(null_to_empty("warehouse")).alias("warehouse"),
            sale_date().alias("business_date"),
        )
        .agg(
            total(F.abs("qty"), where=isnull("incoming")).alias("issued"),
            total(F.abs("qty"), where=col("incoming")).alias("received"),
        )
    )
    running_window = Window.partitionBy("sku", "warehouse").orderBy("business_date")
    balance = F.sum(col("received") - col("issued")).over(running_window)
    return daily_df.withColumn("balance", balance.cast(TOTAL_TYPE))


def till_cash_up(pos_tenders: DataFrame, tender_map: DataFrame) -> DataFrame:
    """Compute expected takings per till, day, currency and payment type, with a running total."""
    payment_types_df = tender_accounts(tender_map).select("tender_id", "payment_type")
    tenders_df = lookup_join(
        pos_tenders, payment_types_df, {"tender_id": upper("tender_id")}
    ).withColumns(
        {
            **{
                name: upper(null_to_empty(name))
                for name in ("site", "drawer", "currency")
            },
            "payment_type": coalesce("payment_type", lit("UNMAPPED")),
        }
    )
    is_change = col("is_change").eqNullSafe(True) | col("line_type").eqNullSafe(CHANGE)
    daily_df = tenders_df.groupBy(
        "site", "drawer", "business_date", "currency", "payment_type"
    ).agg(
        total("amount", where=~is_change & (col("amount") > 0)).alias("taken"),
        total("amount", where=~is_change & (col("amount") < 0)).alias("refunded"),
        total("amount", where=is_change).alias("change_given"),
        total("amount").alias("net"),
    )
    till_window = Window.partitionBy("site", "drawer", "currency", "payment_type")
    running_window = till_window.orderBy("business_date")
    return daily_df.withColumn(
        "running_net", F.sum("net").over(running_window).cast(TOTAL_TYPE)
    )


def audit_sample(ledger: DataFrame, sample_size: int) -> DataFrame:
    """Draw a stratified sample of up to `sample_size` posted transactions per store and kind.

    Rows are weighted to represent their whole stratum. Selection is ordered by a hash of the
    transaction key, so an auditor can reproduce the sample.
    """
    strata_cols = ["store", "doc_kind"]
    transactions_df = (
        ledger.filter(is_posted())
        .groupBy("txn_key")
        .agg(
            first_line("store", "is_return").alias("first"),
            total("amount").alias("amount"),
        )
        .withColumn("doc_kind", document_kind("first.is_return"))
        .select("txn_key", "first.store", "doc_kind", "amount")
    )
    sample_window = Window.partitionBy(*strata_cols).orderBy(sha2("txn_key", 256))
    sample_df = transactions_df.withColumn(
        "lot", row_number().over(sample_window)
    ).filter(col("lot") <= sample_size)
    stratum_sizes_df = transactions_df.groupBy(*strata_cols).agg(
        count("*").alias("stratum_size")
    )
    weight = col("stratum_size") / least("stratum_size", lit(sample_size))
    return sample_df.join(stratum_sizes_df, strata_cols).select(
        "txn_key", *strata_cols, "amount", "stratum_size", weight.alias("weight")
    )


def _deduplicate_ledger_lines(ledger: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate ledger lines on `LINE_KEY`, keeping the earliest load of each."""
    return first_row_per_key(
        ledger.select("ledger_id", *LINE_KEY, *columns), LINE_KEY, ["ledger_id"]
    )
