"""Parse ERP JSON responses into typed rows. Malformed bodies yield nulls instead of raising."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    min_by,
    posexplode,
    transform,
    upper,
    when,
)

from tillbook.functions.money import AMOUNT_TYPE, array_sum, null_to_zero
from tillbook.functions.text import null_to_empty
from tillbook.sources.bodies import parse_json_body

# Schemas for the subset of each ERP payload that is parsed, using the ERP's field names.
STOCK_BODY_SCHEMA = f"""
    ItemWarehouseInfoCollection array<struct<
        WarehouseCode: string, InStock: {AMOUNT_TYPE}, Committed: {AMOUNT_TYPE}>>"""
DOCUMENT_BODY_SCHEMA = f"""
    DocumentLines array<struct<LineNum: int, ItemCode: string, LineStatus: string>>,
    DocumentAdditionalExpenses array<struct<
        ExpenseCode: int, LineTotal: {AMOUNT_TYPE},
        TaxCode: string, DistMethod: string, Billable: string, VatGroup: string>>"""
SUCCESS_BODY_SCHEMA = "DocEntry bigint, DocNum bigint"
FAILURE_BODY_SCHEMA = "error struct<message: struct<value: string>>"

# LineStatus of a document line that has been invoiced or closed manually.
CLOSED_LINE_STATUS = "bost_Close"

# The http_status of a request that timed out. The ERP may still have posted it.
TIMEOUT_STATUS = 0


def stock_availability(erp_stock: DataFrame) -> DataFrame:
    """Return stock levels per SKU and upper-cased warehouse, keeping the first of any duplicates.

    Repartitioning the raw bodies rather than the exploded entries lets the single shuffle also
    distribute the parsing work.
    """
    entries_df = parse_json_body(
        erp_stock.repartition("sku"), STOCK_BODY_SCHEMA
    ).select(
        "sku", posexplode("ItemWarehouseInfoCollection").alias("position", "entry")
    )
    return (
        entries_df.filter(isnotnull("entry.WarehouseCode"))
        .groupBy("sku", upper("entry.WarehouseCode").alias("warehouse"))
        .agg(
            min_by(null_to_zero("entry.InStock"), "position").alias("in_stock"),
            min_by(null_to_zero("entry.Committed"), "position").alias("committed"),
        )
        .withColumn("available", (col("in_stock") - col("committed")).cast(AMOUNT_TYPE))
    )


def parse_documents(erp_documents: DataFrame) -> DataFrame:
    """Replace each posted document's body with `lines` and `expenses` arrays, null if absent."""
    return (
        parse_json_body(erp_documents, DOCUMENT_BODY_SCHEMA)
        .withColumnsRenamed(
            {"DocumentLines": "lines", "DocumentAdditionalExpenses": "expenses"}
        )
        .drop("body")
    )


def is_open(line: Column) -> Column:
    """Check whether a document line can still be invoiced. A null status counts as open."""
    return ~line["LineStatus"].eqNullSafe(CLOSED_LINE_STATUS)


def get_open_line_numbers() -> Column:
    """Return the LineNum of each open line of a parsed document, in document order."""
    return transform(
        F.filter("lines", is_open), lambda line: null_to_zero(line["LineNum"])
    )


def sum_expenses(expense_code: int | None = None) -> Column:
    """Sum a parsed document's expenses, optionally filtered by code; 0 if there are none."""
    expenses = col("expenses")
    if expense_code is not None:
        expenses = F.filter(
            expenses, lambda expense: expense["ExpenseCode"] == expense_code
        )
    return null_to_zero(array_sum(expenses["LineTotal"]))


def explode_open_document_lines(erp_documents: DataFrame) -> DataFrame:
    """Return one row per open line, with its position among all of its document's lines."""
    return (
        parse_documents(erp_documents)
        .withColumn("expense_total", sum_expenses())
        .select("*", posexplode("lines").alias("position", "line"))
        .filter(is_open(col("line")))
        .select(
            "doc_kind",
            "doc_entry",
            "position",
            null_to_zero("line.LineNum").alias("line_num"),
            col("line.ItemCode").alias("item_code"),
            "expense_total",
        )
    )


def read_replies(erp_responses: DataFrame) -> DataFrame:
    """Parse each response's status and body into succeeded, timed_out, doc_entry, doc_num and error.

    A response is successful only if it has a 2xx status and contains both DocEntry and DocNum.
    Also supports streaming DataFrames.
    """
    status_ok = col("http_status").between(200, 299)
    body = col("body")
    parsed_df = parse_json_body(
        erp_responses, SUCCESS_BODY_SCHEMA, when(status_ok, body)
    )
    parsed_df = parse_json_body(parsed_df, FAILURE_BODY_SCHEMA, when(~status_ok, body))
    succeeded = isnotnull("DocEntry") & isnotnull("DocNum")
    error_message = null_to_empty(coalesce("error.message.value", body))
    return parsed_df.withColumns(
        {
            "succeeded": succeeded,
            "timed_out": col("http_status") == TIMEOUT_STATUS,
            "doc_entry": when(succeeded, col("DocEntry")),
            "doc_num": when(succeeded, col("DocNum")),
            "error": when(~status_ok, error_message).when(~succeeded, "no response"),
        }
    ).drop("DocEntry", "DocNum", "http_status", "body")
