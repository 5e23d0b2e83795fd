"""Catch-up billing for open documents that the daily invoicing run will no longer pick up."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, isnotnull

from tillbook.functions.ledger import (
    DAY_KEY,
    LINE_ORDER,
    document_kind,
    first_line,
    is_invoiceable,
    is_posted,
)
from tillbook.functions.money import total
from tillbook.functions.text import first_matching_label
from tillbook.operators import answers, invoices, tills
from tillbook.operators.invoices import GROUP_KEY
from tillbook.operators.keyed import with_match_flag, lookup_join
from tillbook.settings import Settings
from tillbook.sources import erp

# Distinguishes catch-up request ids from regular daily request ids.
SERIES = "catch_up"


def get_open_documents(erp_documents: DataFrame) -> DataFrame:
    """Return the documents that still have `open_lines`, a small subset of all posted documents."""
    parsed = erp.parse_documents(erp_documents).withColumn(
        "open_lines", erp.get_open_line_numbers()
    )
    open_documents = parsed.filter(array_size("open_lines") > 0)
    return open_documents.selectExpr(
        "doc_kind AS base_kind", "doc_entry", "open_lines", "expenses"
    )


def find_orphaned_documents(
    open_documents: DataFrame,
    ledger: DataFrame,
    store_map: DataFrame,
    register: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return the open documents that no daily run will bill, with their catch-up group key.

    `open_documents` is the materialized output of `get_open_documents`. A document takes the day
    key of its first ledger line. The `reason` is day_invoiced if that day is already invoiced, or
    too_old if it falls before the invoicing window.
    """
    open_entries = open_documents.select("doc_entry")
    first_lines = (
        lookup_join(
            ledger.filter(is_invoiceable()), open_entries, ["doc_entry"], "left_semi"
        )
        .groupBy("txn_key", "doc_entry")
        .agg(first_line("is_return", "store", "drawer", "trans_type").alias("first"))
        .groupBy(document_kind("first.is_return").alias("base_kind"), "doc_entry")
        .agg(F.min("first").alias("first"))
        .select("base_kind", "doc_entry", "first.*")
    )
    documents = tills.with_day_key(
        first_lines.join(open_documents, ["base_kind", "doc_entry"]), store_map
    )
    reason = first_matching_label(
        (col("invoiced"), "day_invoiced"),
        (col("business_date") < settings.window_start, "too_old"),
    )
    return (
        with_match_flag(documents, register.filter(is_posted()), DAY_KEY, "invoiced")
        .withColumns({"doc_kind": invoices.billing_kind(), "reason": reason})
        .filter(isnotnull("reason"))
        .select(*GROUP_KEY, "reason", *LINE_ORDER, "branch_id", *open_documents.columns)
    )


def build_catch_up_groups(
    documents: DataFrame, lines: DataFrame, errors: DataFrame, erp_responses: DataFrame
) -> DataFrame:
    """Return one row per group of orphaned documents, with its totals and `status`.

    The status is accepted if the ERP has accepted a request for the group. Otherwise it is the
    condition blocking the group's day, or ready if there is none. `lines` must include day keys.
    """
    groups = documents.groupBy(*GROUP_KEY, "reason").agg(
        count("*").alias("document_count"),
        F.sum(array_size("open_lines")).alias("base_lines"),
        total(erp.sum_expenses()).alias("expense_total"),
    )
    group_responses = lookup_join(
        erp_responses, documents.select(*GROUP_KEY), GROUP_KEY, "left_semi"
    )
    successes = answers.parse_responses(
        group_responses, "invoice", "credit_note"
    ).filter("succeeded")
    flagged_groups = with_match_flag(
        invoices.with_gates(groups, lines, errors), successes, GROUP_KEY, "accepted"
    )
    status = first_matching_label(
        (col("accepted"), "accepted"), (col("status") == "clear", "ready")
    )
    return flagged_groups.withColumn("status", coalesce(status, "status")).select(
        *GROUP_KEY, "reason", "status", "document_count", "base_lines", "expense_total"
    )
