"""Explicit schemas for all tables. Schema inference is never used."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import (
    AMOUNT_TYPE,
    CHARGE_TYPE,
    TOTAL_TYPE,
    UNIT_PRICE_TYPE,
)

TIMESTAMP_TYPE = "timestamp_ntz"

_DAY_KEY_FIELDS = {
    "card_code": "string",
    "business_date": "date",
    "trans_type": "string",
}

_SALE_FIELDS = {
    "txn_key": "string",
    "line_no": "int",
    "company_id": "string",
    "void_flag": "int",
    "is_return": "boolean",
    "store": "string",
    "sold_at": TIMESTAMP_TYPE,
    "sku": "string",
    "description": "string",
    "qty": AMOUNT_TYPE,
    "list_price": AMOUNT_TYPE,
    "amount": AMOUNT_TYPE,
    "amount_ex_tax": AMOUNT_TYPE,
}

_LEDGER_FIELDS = {
    "ledger_id": "bigint",
    **_SALE_FIELDS,
    "doc_num": "bigint",
    "drawer": "string",
    "seq": "bigint",
    "return_ticket": "string",
    "return_drawer": "string",
    "trans_type": "string",
    "tax_code": "string",
    "ticket_no": "string",
    "warehouse": "string",
    "doc_entry": "bigint",
    "duty_type": "string",
    "sales_tax": AMOUNT_TYPE,
}

_TENDER_FIELDS = {
    "transaction_id": "bigint",
    "tender_id": "string",
    "amount": AMOUNT_TYPE,
    "currency": "string",
    "line_type": "string",
    "is_change": "boolean",
    "site": "string",
    "drawer": "string",
    "business_date": "date",
}

_DOCUMENT_FIELDS = {
    "doc_entry": "bigint",
    "doc_kind": "string",
    "doc_num": "bigint",
    "body": "string",
}

_FILE_FIELDS = {"path": "string", "size": "bigint", "modified_at": "timestamp"}

# Source tables provided by each deployment. Columns missing from files with an older schema
# are read as null, so the legacy ledger is declared with the current ledger schema.
SOURCE_SCHEMAS = {
    "pos_lines": {
        "transaction_id": "bigint",
        "site": "string",
        "store": "string",
        "drawer": "string",
        "seq": "bigint",
        "view_type": "string",
        "trans_type": "string",
        "sold_at": TIMESTAMP_TYPE,
        "item_line_id": "bigint",
        "line_no": "int",
        "raw_line_no": "int",
        "item_action": "string",
        "sku": "string",
        "description": "string",
        "item_duty": "string",
        "inventory_location": "string",
        "qty": AMOUNT_TYPE,
        "list_price": AMOUNT_TYPE,
        "amount": AMOUNT_TYPE,
        "amount_ex_tax": AMOUNT_TYPE,
        "grand_amount": AMOUNT_TYPE,
        "net_amount": AMOUNT_TYPE,
        "tax_code": "string",
        "return_drawer": "string",
        "return_ticket": "string",
        "ticket": "int",
        "txn_category": "string",
    },
    "pos_tenders": _TENDER_FIELDS,
    "store_map": {
        "drawer": "string",
        "store_no": "bigint",
        "duty_type": "string",
        "warehouse": "string",
        "card_code": "string",
        "company_id": "string",
    },
    "tender_map": {
        "tender_id": "string",
        "account": "string",
        "payment_type": "string",
        "description": "string",
    },
    "sales_ledger": _LEDGER_FIELDS,
    "legacy_ledger": _LEDGER_FIELDS,
    "delivery_errors": {
        **_SALE_FIELDS,
        "created_at": TIMESTAMP_TYPE,
        "message": "string",
    },
    "store_payments": {
        "payment_id": "bigint",
        "company_id": "bigint",
        "txn_key": "string",
        **_TENDER_FIELDS,
        "created_at": TIMESTAMP_TYPE,
    },
    "daily_invoices": {
        "invoice_id": "bigint",
        "company_id": "bigint",
        "card_code": "string",
        "branch_id": "bigint",
        "business_date": "date",
        "trans_type": "string",
        "doc_num": "bigint",
        "doc_entry": "bigint",
        "payment_doc_num": "bigint",
        "created_at": TIMESTAMP_TYPE,
        "updated_at": TIMESTAMP_TYPE,
        "message": "string",
    },
    "erp_stock": {"sku": "string", "body": "string"},
    "erp_documents": _DOCUMENT_FIELDS,
    "erp_responses": {
        "response_id": "bigint",
        "doc_kind": "string",
        "txn_key": "string",
        **_DAY_KEY_FIELDS,
        "received_at": TIMESTAMP_TYPE,
        "http_status": "int",
        "body": "string",
    },
    # Mock ERP data for simulated runs: responses per attempt and the documents they refer to.
    "erp_next_replies": {
        "reply_id": "bigint",
        "doc_kind": "string",
        "txn_key": "string",
        **_DAY_KEY_FIELDS,
        "attempt": "int",
        "http_status": "int",
        "body": "string",
    },
    "erp_next_documents": _DOCUMENT_FIELDS,
}

# Derived tables, written only by the jobs. Each is empty until its first write.
DERIVED_SCHEMAS = {
    "ledger_archive": _LEDGER_FIELDS,
    # Incremental load state: ledger keys, processed POS files and lines, and rejected lines.
    "ledger_keys": {
        "stem": "bigint",
        "txn_key": "string",
        "line_no": "int",
        "ledger_id": "bigint",
        "business_date": "date",
    },
    "screened_files": _FILE_FIELDS,
    "screened_lines": {"transaction_id": "bigint", "item_line_id": "bigint"},
    "carried_lines": {
        "stem": "bigint",
        "disposition": "string",
        **SOURCE_SCHEMAS["pos_lines"],
    },
    "sales_documents": {
        "txn_key": "string",
        "doc_kind": "string",
        "card_code": "string",
        "branch_id": "bigint",
        "doc_date": "date",
        "duty_label": "string",
        "drawer": "string",
        "reference": "string",
        "lines": f"array<struct<item_code: string, quantity: {AMOUNT_TYPE}, "
        f"unit_price: {UNIT_PRICE_TYPE}, warehouse: string>>",
        "expenses": f"array<struct<expense_code: int, line_total: {CHARGE_TYPE}, "
        "distribution_method: string>>",
    },
    "outbox": {
        "request_id": "string",
        "doc_kind": "string",
        "txn_key": "string",
        **_DAY_KEY_FIELDS,
        "series": "string",
        "attempt": "int",
        "queued_at": TIMESTAMP_TYPE,
        "last_ledger_id": "bigint",
        "snapshot": "bigint",
        "body": "string",
        "endpoint": "string",
    },
    "dispatched": {
        "request_id": "string",
        "doc_kind": "string",
        "txn_key": "string",
        **_DAY_KEY_FIELDS,
        "attempt": "int",
        "queued_at": TIMESTAMP_TYPE,
        "sent_at": TIMESTAMP_TYPE,
    },
    "booked_stock": {
        "sku": "string",
        "warehouse": "string",
        "moved": TOTAL_TYPE,
        "snapshot": "bigint",
    },
    "held_stock": {
        "sku": "string",
        "warehouse": "string",
        "units": TOTAL_TYPE,
        "requests": "bigint",
    },
    "provisional_warehouses": {"ledger_id": "bigint", "warehouse": "string"},
    # Response ingestion state: processed files, active responses, and consumed responses.
    "reply_files": _FILE_FIELDS,
    "reply_inbox": {**SOURCE_SCHEMAS["erp_responses"], "recorded": "boolean"},
    "recorded_replies": {
        "stem": "bigint",
        "response_id": "bigint",
        "doc_kind": "string",
        "txn_key": "string",
        **_DAY_KEY_FIELDS,
        "doc_entry": "bigint",
        "sendings": "int",
    },
    "key_aliases": {"old_key": "string", "new_key": "string"},
    "planned_payments": {
        **_DAY_KEY_FIELDS,
        "branch_id": "bigint",
        "total": TOTAL_TYPE,
        "body": "string",
    },
    "closing_days": _DAY_KEY_FIELDS,
    "catch_up_documents": {
        "request_id": "string",
        "doc_kind": "string",
        **_DAY_KEY_FIELDS,
        "base_kind": "string",
        "doc_entry": "bigint",
    },
    "under_review": {"txn_key": "string"},
    "document_worklist": {"txn_key": "string", "unposted_lines": "bigint"},
    "invoice_worklist": {**_DAY_KEY_FIELDS, "doc_kind": "string", "action": "string"},
    "run_log": {
        "job": "string",
        "run_at": TIMESTAMP_TYPE,
        "stage": "string",
        "outcome": "string",
        "total": "bigint",
    },
    "request_states": {
        "request_kind": "string",
        "request_key": "string",
        "attempts": "bigint",
        "failures": "bigint",
        "state": "string",
        "answered_at": TIMESTAMP_TYPE,
        "doc_num": "bigint",
        "error": "string",
        "batch_id": "bigint",
    },
    "store_day_totals": {
        "store": "string",
        "business_date": "date",
        "trans_type": "string",
        "line_count": "bigint",
        "sold": TOTAL_TYPE,
        "returned": TOTAL_TYPE,
        "last_sold_at": TIMESTAMP_TYPE,
        "batch_id": "bigint",
    },
    "early_tenders": _TENDER_FIELDS,
    "unmatched_tenders": _TENDER_FIELDS,
    "streamed_transactions": {"txn_key": "string"},
    "acceptances": {"txn_key": "string", "accepted_at": TIMESTAMP_TYPE},
    "closed_days": {
        **_DAY_KEY_FIELDS,
        "closed_at": TIMESTAMP_TYPE,
        "batch_id": "bigint",
    },
    "activity_sketches": {
        "store": "string",
        "week": "date",
        "tickets": "binary",
        "skus": "binary",
    },
    "ledger_key_filter": {
        "word_count": "bigint",
        "word_no": "bigint",
        "bits": "bigint",
    },
}

TABLE_SCHEMAS = SOURCE_SCHEMAS | DERIVED_SCHEMAS


def get_schema_ddl(table: str) -> str:
    """Return the table's schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in TABLE_SCHEMAS[table].items()
    )


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the columns of `df` to match the table's schema. Fails on missing columns."""
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in TABLE_SCHEMAS[table].items()
        )
    )


def create_empty_table(spark: SparkSession, table: str) -> DataFrame:
    """Return a DataFrame with the table's schema that the optimizer recognizes as empty."""
    columns = (
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in TABLE_SCHEMAS[table].items()
    )
    return spark.range(1).selectExpr(*columns).limit(0)
