"""Helpers for building small test tables and collecting results."""

import json
from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillbook import Books, Settings
from tillbook.queries.statements import render_sql
from tillbook.sources.schemas import SOURCE_SCHEMAS

SETTINGS = Settings(run_at=datetime(2025, 3, 31, 6))
DAY = date(2025, 3, 20)
NOON = datetime(2025, 3, 20, 12)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
}

# Default column values, which tests can override: one unit of SKU A, sold on till T of store 1.
DEFAULTS = {
    "site": "S",
    "store": "1",
    "store_no": 1,
    "drawer": "T",
    "seq": 1,
    "ticket": 1,
    "txn_key": "1T1",
    "transaction_id": 1,
    "line_no": 1,
    "view_type": "RetailTransactionStockView",
    "txn_category": "Sale",
    "item_action": "SELL",
    "trans_type": "DF",
    "item_duty": "DutyFree",
    "duty_type": "DF",
    "sku": "A",
    "qty": 1,
    "list_price": 10,
    "amount": 10,
    "amount_ex_tax": 10,
    "is_return": False,
    "void_flag": 0,
    "company_id": 3,
    "branch_id": 3,
    "card_code": "C1",
    "sold_at": NOON,
    "created_at": NOON,
    "received_at": NOON,
    "business_date": DAY,
    "tender_id": "CASH",
    "line_type": "TenderMerch",
    "is_change": False,
    "doc_kind": "delivery",
    "attempt": 1,
}
LEDGER_DEFAULTS = {"return_ticket": "-1", "return_drawer": "0"}
AUTO_INCREMENT_COLUMNS = (
    "ledger_id",
    "item_line_id",
    "payment_id",
    "invoice_id",
    "response_id",
    "reply_id",
)


class UnreachableGateway:
    """Gateway stub that fails the job before anything is sent."""

    def send(self, _):
        raise OSError("stopped")


def settings_after_hours(hours):
    """Return the default settings with `run_at` advanced by `hours`."""
    return replace(SETTINGS, run_at=SETTINGS.run_at + timedelta(hours=hours))


def write_table(path, table, rows):
    """Write a source table to Parquet, filling in defaults and sequential IDs starting at 1."""
    columns = dict(SOURCE_SCHEMAS[table])
    if table == "legacy_ledger":
        for new_column in ("doc_entry", "duty_type", "sales_tax"):
            del columns[new_column]
    defaults = DEFAULTS | (LEDGER_DEFAULTS if "ledger_id" in columns else {})
    records = [
        defaults | dict.fromkeys(AUTO_INCREMENT_COLUMNS, n) | row
        for n, row in enumerate(rows, 1)
    ]
    arrays = {
        name: pa.array(
            [_coerce_value(row.get(name), dtype) for row in records], ARROW_TYPES[dtype]
        )
        for name, dtype in columns.items()
    }
    pq.write_table(pa.table(arrays), path)


def write_tables(folder, **tables):
    """Write every source table and return the directory path. Omitted tables are written empty."""
    assert tables.keys() <= SOURCE_SCHEMAS.keys()
    for table in SOURCE_SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def stock(sku="A", **available):
    """Build an erp_stock row with the given quantity in each warehouse."""
    entries = [
        {"WarehouseCode": code, "InStock": units} for code, units in available.items()
    ]
    return {"sku": sku, "body": json.dumps({"ItemWarehouseInfoCollection": entries})}


def make_document(entry, statuses=("bost_Open",), expenses=(), **columns):
    """Build an erp_documents row with one line per status."""
    lines = [
        {"LineNum": line_num, "LineStatus": status}
        for line_num, status in enumerate(statuses)
    ]
    body = json.dumps(
        {"DocumentLines": lines, "DocumentAdditionalExpenses": list(expenses)}
    )
    return {"doc_entry": entry, "doc_num": entry, "body": body, **columns}


def accepted_response(number, **columns):
    """Build a successful erp_responses row with DocNum `number` and DocEntry `number + 1000`."""
    body = json.dumps({"DocNum": number, "DocEntry": number + 1000})
    return {"http_status": 201, "body": body, **columns}


def rejected_response(error_message, **columns):
    """Build an HTTP 400 erp_responses row with the given error message."""
    body = json.dumps({"error": {"message": {"value": error_message}}})
    return {"http_status": 400, "body": body, **columns}


def rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(v is not None, v) for v in row]
    )


def to_multiset(records):
    """Convert rows to a multiset, rounding floats to nine decimal places."""
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row)
        for row in records
    )


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def count_scanned_rows(df):
    """Return the output row count of the largest scan in an already collected DataFrame's plan."""
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return max(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def get_stage_counters(books, stage):
    """Return the run log counters for a stage, keyed by outcome."""
    return dict(rows(books["run_log"].filter(f"stage = '{stage}'"), "outcome", "total"))


def reopen_books(books):
    """Reload the books from storage, as a new process would."""
    return Books(books.spark, books.source_dir, books.state_dir)


def connect(data_dir):
    """Open a DuckDB connection with a view of each source table."""
    connection = duckdb.connect()
    for table in SOURCE_SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def run_reference_sql(tables, name):
    """Run a named SQL statement on a data directory or connection and return the rows as dicts."""
    result = (connect(tables) if isinstance(tables, str) else tables).execute(
        render_sql(name)
    )
    columns = [column[0] for column in result.description]
    return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]


def _coerce_value(value, dtype):
    if value is not None and dtype.startswith("decimal"):
        return Decimal(str(value))
    return str(value) if value is not None and dtype == "string" else value
