"""Reconcile transactions left partially posted by a crash against their ERP documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    bool_and,
    bool_or,
    col,
    explode,
    lit,
    nullif,
    transform,
    when,
)

from tillbook.functions.ledger import (
    LINE_KEY,
    LINE_ORDER,
    NEVER_INVOICE,
    document_kind,
    first_line,
    is_posted,
    is_unposted,
)
from tillbook.functions.pos import is_fee
from tillbook.functions.text import first_matching_label, normalize_code
from tillbook.operators.keyed import first_row_per_key, lookup_join
from tillbook.operators.ordered import with_preceding_sum
from tillbook.settings import Settings
from tillbook.sources import erp
from tillbook.sources.scratch import materialize


def plan_partial_posting_recovery(
    ledger: DataFrame, erp_documents: DataFrame, settings: Settings
) -> DataFrame:
    """Return an `action` and the resulting ids for each unposted line of a partly posted transaction.

    The first posted line is the anchor, which identifies the ERP document. Each document line
    matches one ledger line with the same SKU: first those with the anchor's doc_num, then the
    unposted ones in line order. Any fee expense on the document matches all fee lines.

    stamp: the line is matched and takes the anchor's ids. leave: it still needs to be posted.
    review: the document is missing, unparseable or has no lines, so matching is not possible.
    """
    columns = [
        *LINE_ORDER,
        "is_return",
        "doc_num",
        "doc_entry",
        normalize_code("sku").alias("sku"),
    ]
    ledger_lines = materialize(ledger.select(*columns))
    posted = ledger_lines.filter(is_posted())
    unposted = ledger_lines.filter(is_unposted())
    documents = materialize(_get_anchor_documents(posted, erp_documents, settings))

    lines = lookup_join(unposted, documents.drop("skus"), ["txn_key"], "inner")
    sku_key = ["txn_key", "sku"]
    order_by = [name for name in LINE_ORDER if name != "txn_key"]
    ranked = with_preceding_sum(
        lines.withColumn("one", lit(1)), sku_key, order_by, "one", "turn"
    )
    is_matched = when(is_fee(settings), col("has_levy")).otherwise(
        col("turn") < col("spare")
    )
    action = first_matching_label(
        (~col("readable"), "review"), (is_matched, "stamp"), otherwise="leave"
    )
    doc_id_cols = (
        when(action == "stamp", col(f"anchor.{name}")).otherwise(col(name)).alias(name)
        for name in ("doc_num", "doc_entry")
    )
    joined = lookup_join(ranked, _count_unclaimed_lines(documents, posted), sku_key)
    return joined.select("ledger_id", *LINE_KEY, action.alias("action"), *doc_id_cols)


def summarize_recovery(recovery_plan: DataFrame) -> DataFrame:
    """Summarize `plan_partial_posting_recovery` per transaction: in_full, in_part, review or left."""
    is_recovered = col("action") == "stamp"
    outcome = first_matching_label(
        (bool_or(col("action") == "review"), "review"),
        (bool_and(is_recovered), "in_full"),
        (bool_or(is_recovered), "in_part"),
        otherwise="left",
    )
    return recovery_plan.groupBy("txn_key").agg(outcome.alias("outcome"))


def _get_anchor_documents(
    posted: DataFrame, erp_documents: DataFrame, settings: Settings
) -> DataFrame:
    """Return each transaction's `anchor` with its document's `readable`, `skus` and `has_levy`.

    Documents are looked up by the anchor's doc_entry, or by doc_num if doc_entry is null or
    `NEVER_INVOICE`. Only the bodies of referenced documents are shuffled and parsed.
    """
    anchor = first_line("is_return", "doc_num", "doc_entry").alias("anchor")
    doc_entry = nullif("anchor.doc_entry", lit(NEVER_INVOICE))
    anchors = posted.groupBy("txn_key").agg(anchor)
    anchors = materialize(
        anchors.withColumn("doc_kind", document_kind("anchor.is_return"))
    )

    def lookup_documents(df: DataFrame, id_col: str) -> DataFrame:
        document_keys = df.select("txn_key", "doc_kind", f"anchor.{id_col}")
        return lookup_join(erp_documents, document_keys, ["doc_kind", id_col], "inner")

    by_entry = lookup_documents(anchors.filter(doc_entry.isNotNull()), "doc_entry")
    by_number = lookup_documents(anchors.filter(doc_entry.isNull()), "doc_num")
    first_by_number = first_row_per_key(by_number, ["txn_key"], ["doc_entry"])
    parsed_documents = erp.parse_documents(by_entry.unionByName(first_by_number))
    return anchors.join(parsed_documents, "txn_key", "left").select(
        "txn_key",
        "anchor",
        (array_size("lines") > 0).eqNullSafe(True).alias("readable"),
        transform("lines.ItemCode", lambda code: normalize_code(code)).alias("skus"),
        array_contains("expenses.ExpenseCode", settings.fee_expense_code).alias(
            "has_levy"
        ),
    )


def _count_unclaimed_lines(documents: DataFrame, posted: DataFrame) -> DataFrame:
    """Count the document lines not yet matched to a posted line (`spare`), per transaction and SKU."""
    document_lines = documents.select(
        "txn_key", explode("skus").alias("sku"), lit(1).alias("lines")
    )
    posted_with_anchor = lookup_join(
        posted, documents.select("txn_key", "anchor"), ["txn_key"], "inner"
    )
    matched_lines = posted_with_anchor.filter("doc_num = anchor.doc_num").select(
        "txn_key", "sku", lit(-1)
    )
    return (
        document_lines.union(matched_lines)
        .groupBy("txn_key", "sku")
        .agg(F.sum("lines").alias("spare"))
    )
