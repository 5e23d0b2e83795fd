"""Reports that match returns to their original sales and detect refund anomalies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    sqrt,
    struct,
    upper,
    when,
)

from tillbook.functions import pos
from tillbook.functions.dates import sale_date
from tillbook.functions.ledger import LINE_ORDER
from tillbook.functions.money import TOTAL_TYPE, null_to_zero, total
from tillbook.functions.text import first_matching_label
from tillbook.operators.graphs import find_roots
from tillbook.operators.ingest import NO_RETURN_TICKET, filter_eligible_lines
from tillbook.operators.keyed import lookup_join, semi_join
from tillbook.operators.ordered import as_of_join, with_preceding_sum
from tillbook.settings import Settings
from tillbook.sources.scratch import materialize

# Printed ticket numbers wrap around, so this key needs a timestamp to uniquely identify a purchase.
RECEIPT_KEY = ["store", "drawer", "ticket"]
UPLOAD_ORDER = ["sold_at", "transaction_id"]
MAX_TRANSACTION_ID = 2**63 - 1

# Flag a store-day when its z-score exceeds the threshold and it has at least the minimum refund count.
ANOMALY_Z_SCORE_THRESHOLD = 4
ANOMALY_MIN_REFUNDS = 3


def match_returns(
    ledger: DataFrame, pos_lines: DataFrame, settings: Settings
) -> DataFrame:
    """As-of join each returned line to the latest sale with its receipt key and compare quantities."""
    sales = filter_eligible_lines(pos_lines, settings).filter(pos.is_sale())
    return_lines = ledger.filter("is_return").select(
        *LINE_ORDER,
        "sku",
        F.abs("qty").alias("units"),
        "store",
        upper("return_drawer").alias("drawer"),
        col("return_ticket").alias("ticket"),
        # Sort the return after all uploads with the same timestamp so it can match a sale at that time.
        lit(MAX_TRANSACTION_ID).alias("transaction_id"),
    )
    has_reference = col("ticket") != NO_RETURN_TICKET
    returns_with_origin = materialize(
        as_of_join(
            return_lines,
            _normalize_receipt_key(sales),
            RECEIPT_KEY,
            UPLOAD_ORDER,
            "origin",
        ).select(
            *LINE_ORDER,
            "sku",
            "units",
            has_reference.alias("referenced"),
            when(has_reference, col("origin.transaction_id")).alias("origin_id"),
        )
    )
    purchase_key = ["origin_id", "sku"]
    matched_returns = returns_with_origin.filter(isnotnull("origin_id"))
    sold_quantities = (
        semi_join(
            sales.withColumnRenamed("transaction_id", "origin_id"),
            matched_returns,
            purchase_key,
        )
        .select(*purchase_key, "item_line_id", "qty")
        .distinct()
        .groupBy(*purchase_key)
        .agg(total(F.abs("qty")).alias("sold_qty"))
    )
    returns_with_qty = lookup_join(
        with_preceding_sum(
            matched_returns, purchase_key, LINE_ORDER, "units", "earlier"
        ),
        sold_quantities,
        purchase_key,
    )
    returns_with_qty = returns_with_qty.withColumns(
        {
            "sold_qty": null_to_zero("sold_qty"),
            "returned_qty": (col("earlier") + col("units")).cast(TOTAL_TYPE),
        }
    )
    status = first_matching_label(
        (~col("referenced"), "no_reference"),
        (isnull("origin_id"), "not_found"),
        (col("sold_qty") == 0, "not_sold"),
        (col("returned_qty") > col("sold_qty"), "over_returned"),
        otherwise="matched",
    )
    all_returns = returns_with_qty.unionByName(
        returns_with_origin.filter(isnull("origin_id")), allowMissingColumns=True
    )
    return all_returns.select(
        "ledger_id", "origin_id", "sold_qty", "returned_qty", status.alias("status")
    )


def exchange_chains(pos_lines: DataFrame, settings: Settings) -> DataFrame:
    """Return the parent, root and depth in the exchange chain for each upload with a returned line."""
    line_order = struct("line_no", "item_line_id")
    has_reference = (
        pos.is_refund() & isnotnull("return_drawer") & isnotnull("return_ticket")
    )
    reference = struct(upper("return_drawer").alias("drawer"), "return_ticket")
    uploads = materialize(
        filter_eligible_lines(pos_lines, settings)
        .groupBy("transaction_id")
        .agg(
            min_by(struct(*RECEIPT_KEY, "sold_at"), line_order).alias("first"),
            min_by(reference, when(has_reference, line_order)).alias("reference"),
            bool_or(pos.is_refund()).alias("refunds"),
        )
        .select("transaction_id", "first.*", "reference", "refunds")
    )
    child_uploads = uploads.filter(isnotnull("reference")).select(
        "store",
        "reference.drawer",
        col("reference.return_ticket").alias("ticket"),
        *UPLOAD_ORDER,
    )
    edges = materialize(
        as_of_join(
            child_uploads,
            _normalize_receipt_key(uploads),
            RECEIPT_KEY,
            UPLOAD_ORDER,
            "parent",
        )
        .selectExpr("transaction_id AS node", "parent.transaction_id AS parent")
        .dropna()
    )
    chains = edges.join(find_roots(edges), "node").withColumnRenamed(
        "node", "transaction_id"
    )
    return (
        uploads.filter("refunds")
        .join(chains, "transaction_id", "left")
        .select(
            "transaction_id",
            col("parent").alias("parent_id"),
            coalesce("root", "transaction_id").alias("root_id"),
            null_to_zero("depth").alias("depth"),
        )
    )


def refund_anomalies(pos_lines: DataFrame, settings: Settings) -> DataFrame:
    """Score each store's daily refund count against its refund rate on all other days.

    The score is a binomial z-score. Each window partition holds only one row per calendar day.
    """
    daily_counts = (
        filter_eligible_lines(pos_lines, settings)
        .groupBy("store", sale_date().alias("business_date"), "transaction_id")
        .agg(bool_or(pos.is_refund()).alias("refund"))
        .groupBy("store", "business_date")
        .agg(count("*").alias("tickets"), count_if("refund").alias("refunds"))
    )
    tickets = col("tickets")
    refunds = col("refunds")
    store_window = Window.partitionBy("store")
    expected_rate = (F.sum(refunds).over(store_window) - refunds + 1) / (
        F.sum(tickets).over(store_window) - tickets + 2
    )
    expected_refunds = tickets * col("expected_rate")
    z_score = (refunds - expected_refunds) / sqrt(
        expected_refunds * (1 - col("expected_rate"))
    )
    return (
        daily_counts.withColumn("expected_rate", expected_rate)
        .withColumn("score", z_score)
        .withColumn(
            "flagged",
            (col("score") > ANOMALY_Z_SCORE_THRESHOLD)
            & (refunds >= ANOMALY_MIN_REFUNDS),
        )
    )


def _normalize_receipt_key(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"drawer": upper("drawer"), "ticket": col("ticket").cast("string")}
    )
