"""Reconciliation reports across the POS, the ledger, payments and the ERP."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tillbook.functions.ledger import (
    DAY_KEY,
    LINE_KEY,
    document_kind,
    first_line,
    is_invoiceable,
    is_posted,
    is_unposted,
)
from tillbook.functions.money import (
    TOLERANCE,
    TOTAL_TYPE,
    as_charge,
    null_to_zero,
    total,
)
from tillbook.functions.pos import POS_LINE_ID, is_fee
from tillbook.functions.text import first_matching_label, normalize_code
from tillbook.operators import tills
from tillbook.operators.ingest import filter_eligible_lines
from tillbook.operators.keyed import with_match_flag
from tillbook.operators.payments import takings
from tillbook.settings import Settings
from tillbook.sources import erp


def reconcile_pos_with_ledger(
    pos_lines: DataFrame, ledger: DataFrame, settings: Settings
) -> DataFrame:
    """Return sale lines missing from either side, or whose latest upload differs from the first load."""
    group_cols = ["store", normalize_code("drawer").alias("drawer"), "seq", "line_no"]
    compare_cols = ["sku", "qty", "amount"]
    latest_pos_lines = (
        filter_eligible_lines(pos_lines, settings)
        .groupBy(*group_cols)
        .agg(max_by(struct(*compare_cols), struct(*POS_LINE_ID)).alias("pos"))
    )
    first_ledger_lines = ledger.groupBy(*group_cols).agg(
        min_by(struct(*compare_cols), "ledger_id").alias("ledger"),
        min_by(is_posted(), "ledger_id").alias("posted"),
    )
    status = first_matching_label(
        (isnull("ledger"), "pos_only"),
        (isnull("pos"), "ledger_only"),
        (col("pos") != col("ledger"), "changed"),
    )
    join_key = ["store", "drawer", "seq", "line_no"]
    value_cols = [
        col(side)[name].alias(f"{side}_{name}")
        for name in compare_cols
        for side in ("pos", "ledger")
    ]
    return (
        latest_pos_lines.join(first_ledger_lines, join_key, "full")
        .select(*join_key, status.alias("status"), *value_cols, "posted")
        .fillna({"posted": False})
        .filter(isnotnull("status"))
    )


def reconcile_ledger_with_erp(
    ledger: DataFrame, erp_documents: DataFrame, settings: Settings
) -> DataFrame:
    """Compare every document in the ledger or the ERP by presence, line count and sales tax."""
    ledger_docs = (
        ledger.filter(is_invoiceable())
        .groupBy("txn_key", "doc_entry")
        .agg(
            first_line("is_return", "sales_tax").alias("first"),
            count_if(~is_fee(settings)).alias("lines"),
        )
        .groupBy(document_kind("first.is_return").alias("doc_kind"), "doc_entry")
        .agg(
            F.sum("lines").alias("ledger_lines"),
            as_charge(null_to_zero(F.min("first")["sales_tax"])).alias("ledger_tax"),
        )
    )
    erp_docs = erp.parse_documents(erp_documents).select(
        "doc_kind",
        "doc_entry",
        "doc_num",
        array_size("lines").cast("bigint").alias("erp_lines"),
        when(isnotnull("lines"), erp.sum_expenses(settings.tax_expense_code)).alias(
            "erp_tax"
        ),
    )
    status = first_matching_label(
        (isnull("ledger_lines"), "erp_only"),
        (isnull("doc_num"), "ledger_only"),
        (isnull("erp_lines"), "unreadable"),
        (col("ledger_lines") != col("erp_lines"), "lines_differ"),
        (col("ledger_tax") != col("erp_tax"), "tax_differs"),
        otherwise="agreed",
    )
    joined = ledger_docs.join(erp_docs, ["doc_kind", "doc_entry"], "full")
    return joined.withColumn("status", status).drop("doc_num")


def tender_balance(pos_lines: DataFrame, pos_tenders: DataFrame) -> DataFrame:
    """Return uploads whose tenders, net of change, are missing or do not match the amount due."""
    ticket_totals = pos_lines.groupBy("transaction_id").agg(
        F.max("grand_amount").alias("due"), count("*").alias("lines")
    )
    tender_totals = pos_tenders.groupBy("transaction_id").agg(
        total("amount").alias("tendered")
    )
    difference = (col("tendered") - col("due")).cast(TOTAL_TYPE)
    status = first_matching_label(
        (isnull("lines"), "no_lines"),
        (isnull("tendered"), "no_tenders"),
        (isnull("due"), "no_total"),
        (difference > TOLERANCE, "overpaid"),
        (difference < -TOLERANCE, "underpaid"),
    )
    return (
        ticket_totals.join(tender_totals, "transaction_id", "full")
        .withColumns({"difference": difference, "status": status})
        .filter(isnotnull("status"))
        .drop("lines")
    )


def invoice_payment_variance(
    ledger: DataFrame, store_map: DataFrame, payments: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Compute the variance between payments received and posted goods plus tax, per `DAY_KEY`."""
    posted_sales = (
        tills.with_day_key(ledger.filter(is_posted()), store_map)
        .groupBy(*DAY_KEY, "txn_key")
        .agg(
            F.sum("amount").alias("goods"),
            first_line("sales_tax")["sales_tax"].alias("tax"),
        )
    )
    payment_amounts = takings(payments, ledger, store_map).select(
        *DAY_KEY, col("amount").alias("takings")
    )
    daily_totals = (
        posted_sales.unionByName(payment_amounts, allowMissingColumns=True)
        .groupBy(*DAY_KEY)
        .agg(*(total(name).alias(name) for name in ("goods", "tax", "takings")))
        .withColumn(
            "variance", (col("takings") - col("goods") - col("tax")).cast(TOTAL_TYPE)
        )
    )
    return with_match_flag(
        daily_totals, invoices.filter(is_posted()), DAY_KEY, "invoiced"
    )


def state_integrity(
    ledger: DataFrame, errors: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return one row per violated `rule` and transaction, with the number of violating rows.

    The three tables are unioned and aggregated by line and then by transaction, avoiding a join.
    """
    unioned = (
        ledger.select(*LINE_KEY, "ledger_id", "doc_num", "doc_entry")
        .unionByName(
            errors.select(*LINE_KEY, lit(1).alias("error")), allowMissingColumns=True
        )
        .unionByName(payments.select("txn_key", "payment_id"), allowMissingColumns=True)
    )
    counts_by_line = unioned.groupBy(*LINE_KEY).agg(
        count("ledger_id").alias("lines"),
        count_if(is_posted()).alias("posted"),
        count_if(isnotnull("ledger_id") & is_unposted()).alias("unposted"),
        count_if(is_posted() & isnull("doc_entry")).alias("entryless"),
        count("error").alias("errors"),
        count("payment_id").alias("payments"),
    )
    line_count = col("lines")
    error_count = col("errors")
    rules = {
        "half_posted": when(F.sum("posted") > 0, F.sum("unposted")),
        "missing_entry": F.sum("entryless"),
        "repeated_line": F.sum(when(line_count > 1, line_count - 1)),
        "orphan_error": F.sum(when(line_count == 0, error_count)),
        "stale_error": F.sum(
            when((line_count > 0) & (line_count == col("posted")), error_count)
        ),
        "orphan_payment": when(F.sum(line_count) == 0, F.sum("payments")),
    }
    return (
        counts_by_line.groupBy("txn_key")
        .agg(*(violation_count.alias(rule) for rule, violation_count in rules.items()))
        .unpivot("txn_key", list(rules), "rule", "row_count")
        .filter(col("row_count") > 0)
        .select("rule", "txn_key", "row_count")
    )
