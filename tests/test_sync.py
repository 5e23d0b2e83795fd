"""Test the sync job and its stages on small inputs with hand-computed results."""

import json
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.tables import (
    NOON,
    SETTINGS,
    settings_after_hours,
    get_stage_counters,
    reopen_books,
    rows,
    stock,
)
from tillbook.plans import sync
from tillbook.sources import files

STORE_MAP = [{"warehouse": "W1"}, {"warehouse": "W2"}]
STATE_TABLES = ("sales_ledger", "delivery_errors", "outbox")


def test_ingest_deduplicates_lines_and_counts_skipped_rows(make_books):
    ticket = {"store": "01", "ticket": 9, "grand_amount": "12.5", "net_amount": 10}
    books = make_books(
        store_map=[*STORE_MAP, {"warehouse": "W1", "duty_type": "DP"}],
        sales_ledger=[{"ledger_id": 40, "txn_key": "01t1", "doc_num": 7}],
        pos_lines=[
            {**ticket, "line_no": 1},
            {**ticket, "line_no": 2, "item_line_id": 2, "description": "gin"},
            {**ticket, "line_no": 2, "item_line_id": 2, "description": "gin"},
            {**ticket, "line_no": 2, "transaction_id": 2, "description": "edited"},
            {**ticket, "line_no": 3, "trans_type": "DP"},
            {**ticket, "line_no": 4, "trans_type": "DP", "sku": " fee"},
            {**ticket, "line_no": 5, "drawer": "unknown"},
            {**ticket, "line_no": 6, "item_action": "VOID"},
        ],
    )
    inserted = sync.ingest_pos_lines(books, SETTINGS)
    assert rows(
        inserted, "txn_key", "line_no", "description", "ticket_no", "sales_tax"
    ) == [
        ("01T1", 2, "gin", "ST9", Decimal("2.5")),
        ("01T1", 4, None, "ST9", Decimal("2.5")),
    ]
    assert set(rows(inserted, "void_flag", "doc_num", "doc_entry", "warehouse")) == {
        (0, *[None] * 3)
    }
    assert get_stage_counters(books, "ingest") == {
        "new": 2,
        "duplicate": 2,
        "excluded": 1,
        "unmapped": 1,
    }
    ids = [ledger_id for (ledger_id,) in rows(books.ledger(), "ledger_id")]
    assert 40 == ids[0] < ids[1] < ids[2]
    assert sync.ingest_pos_lines(reopen_books(books), SETTINGS).isEmpty()


def test_ingest_with_batch_limit_advances_without_splitting_transactions(make_books):
    lines = [
        {"seq": seq, "transaction_id": seq, "line_no": n}
        for seq in (1, 2)
        for n in (1, 2, 3)
    ]
    books = make_books(store_map=STORE_MAP, pos_lines=lines)
    batch_settings = replace(SETTINGS, batch_size=2)
    assert rows(sync.ingest_pos_lines(books, batch_settings), "seq") == [(1,)] * 3
    assert get_stage_counters(books, "ingest")["postponed"] == 3
    assert rows(sync.ingest_pos_lines(books, batch_settings), "seq") == [(2,)] * 3


def test_sync_updates_ledger_quarantine_and_outbox_atomically(make_books, monkeypatch):
    books = make_books(
        store_map=STORE_MAP,
        erp_stock=[stock(W1=4, W2=5)],
        sales_ledger=[
            {"txn_key": "ready", "qty": 5, "trans_type": None},
            {"txn_key": "ready", "line_no": 2, "qty": 99, "warehouse": " hand "},
            {"txn_key": "levy", "sku": "FEE"},
            {"txn_key": "short", "qty": 6},
            {"txn_key": "short", "line_no": 2},
            {"txn_key": "duty", "sku": "SVC"},
            {"txn_key": "duty", "line_no": 2, "duty_type": "DP"},
            {"txn_key": "duty", "line_no": 3},
            {"txn_key": "till", "store": "8"},
            {"txn_key": "posted", "doc_num": 7, "doc_entry": 8},
        ],
    )
    before = {table: rows(books[table]) for table in STATE_TABLES}

    def fail_publish(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "publish_text", fail_publish)
        sync.sync_sales(books, SETTINGS)
    books = reopen_books(books)
    assert {table: rows(books[table]) for table in STATE_TABLES} == before

    assert dict(rows(sync.sync_sales(books, SETTINGS), "txn_key", "outcome")) == {
        "ready": "ready",
        "levy": "fee_only",
        "short": "no_stock",
        "duty": "item_unmapped",
        "till": "header_unmapped",
    }
    assert rows(
        books.ledger(), "ledger_id", "doc_num", "doc_entry", "warehouse", "trans_type"
    ) == [
        (1, None, None, "W2", None),
        (2, None, None, " hand ", "DF"),
        (3, -2, 0, None, "DF"),
        (4, -1, None, None, "DF"),
        (5, None, None, "W1", "DF"),
        (6, -1, None, "W1", "DF"),
        (7, -1, None, None, "DF"),
        (8, -1, None, None, "DF"),
        (9, -1, None, None, "DF"),
        (10, 7, 8, None, "DF"),
    ]
    assert rows(books["delivery_errors"], "txn_key", "line_no", "message") == [
        ("duty", 2, "[Sin Mapeo] The store map lacks drawer T, store 1, duty DP"),
        ("duty", 3, "[Sin Mapeo] The store map lacks drawer T, store 1, duty DP"),
        ("short", 1, "[Insufficient Inventory] Not enough in any of: W1, W2"),
        ("till", 1, "[Sin Mapeo] The store map lacks drawer T, store 8, duty DF"),
    ]
    assert rows(books["outbox"], "txn_key", "endpoint") == [("ready", "DeliveryNotes")]
    assert set(get_stage_counters(books, "documents").values()) == {1}


def test_second_sync_does_not_rewrite_archived_lines(spark, make_books):
    def read_last_written_keys(table):
        written_df = spark.read.schema("txn_key string").parquet(
            books.folders(table)[-1]
        )
        return rows(written_df, "txn_key")

    books = make_books(
        store_map=STORE_MAP,
        sales_ledger=[
            {"txn_key": "posted", "doc_num": 7},
            {"txn_key": "stale error", "doc_num": 8},
            {"txn_key": "waiting", "sku": "SVC"},
        ],
        delivery_errors=[{"txn_key": "stale error", "message": "x"}],
    )
    sync.sync_sales(books, SETTINGS)
    assert read_last_written_keys("ledger_archive") == [("posted",)]
    sync.sync_sales(books, settings_after_hours(1))
    assert read_last_written_keys("ledger_archive") == []
    assert read_last_written_keys("sales_ledger") == [("stale error",), ("waiting",)]
    assert books.ledger().count() == 3


def test_running_stock_allocates_last_unit_only_once(make_books):
    lines = [
        {"seq": n, "transaction_id": n, "sold_at": NOON + timedelta(n)}
        for n in range(1, 6)
    ]
    lines[3]["item_action"] = "RETURN"
    books = make_books(
        store_map=STORE_MAP, erp_stock=[stock(W1=1, W2=1)], pos_lines=lines
    )
    report = sync.sync_running_stock(books, SETTINGS)
    assert report.columns[4:7] == ["outcome", "warehouses", "line_count"]
    assert rows(report, "txn_key", "outcome", "warehouses", "goods_total") == [
        ("1T1", "ready", "W1", 10),
        ("1T2", "ready", "W2", 10),
        ("1T3", "no_stock", None, None),
        ("1T4", "ready", "W1", 10),
        ("1T5", "ready", "W1", 10),
    ]
    ledger_rows = rows(books.ledger(), "seq", "doc_num", "warehouse")
    assert ledger_rows[:3] == [(1, None, "W1"), (2, None, "W2"), (3, -1, None)]
    assert rows(books["delivery_errors"], "txn_key") == [("1T3",)]
    bodies = dict(rows(books["outbox"], "txn_key", "body"))
    assert len(bodies) == 4 and '"WarehouseCode":"W2"' in bodies["1T2"]

    sync.sync_running_stock(books, settings_after_hours(1))
    assert (
        books["outbox"].count() == 4
    ), "a unit that is already on its way was promised again"


def test_sync_is_noop_without_store_map(make_books):
    errors = [{"message": "[ERP Error]"}]
    books = make_books(pos_lines=[{}], sales_ledger=[{}], delivery_errors=errors)
    assert sync.sync_sales(books, SETTINGS).isEmpty()
    assert files.list_names(books.spark, books.state_dir) == []
    assert rows(sync.preview_sync(books, SETTINGS), "total") == [(0,)] * 12


def test_fee_and_service_codes_are_configurable(make_books):
    lines = [{"sku": "ECO", "amount": 2}, {"sku": "WRAP", "line_no": 2}]
    books = make_books(store_map=STORE_MAP, sales_ledger=lines)
    custom_settings = replace(
        SETTINGS, fee_sku=" eco", service_skus=("wrap",), fee_expense_code=9
    )
    body = json.loads(sync.write_outbox(books, custom_settings).first().body)
    assert [line["ItemCode"] for line in body["DocumentLines"]] == ["WRAP"]
    assert [
        expense["ExpenseCode"] for expense in body["DocumentAdditionalExpenses"]
    ] == [9]


def test_recheck_validates_overrides_and_saves_allocations_until_first_failure(
    make_books,
):
    lines = [
        {"txn_key": "blocked", "line_no": 1},
        {"txn_key": "blocked", "line_no": 2, "warehouse": "W1"},
        {"txn_key": "blocked", "line_no": 3},
        {"txn_key": "freed", "line_no": 1},
    ]
    errors = [line | {"message": "[Insufficient Inventory]"} for line in lines]
    books = make_books(
        store_map=STORE_MAP,
        erp_stock=[stock(W2=1)],
        sales_ledger=[line | {"doc_num": -1} for line in lines],
        delivery_errors=[
            *errors,
            {"txn_key": "freed", "line_no": 2, "message": "[Sin Mapeo]"},
        ],
    )
    sync.recheck_stock(books, SETTINGS)
    assert rows(books.ledger(), "ledger_id", "warehouse", "doc_num") == [
        (1, "W2", -1),
        (2, "W1", -1),
        (3, None, -1),
        (4, "W2", -1),
    ]
    assert rows(books["delivery_errors"], "txn_key") == [("blocked",)] * 3


def test_retries_only_configured_error_classes(make_books):
    tags = {"a": "[Sin Mapeo]", "b": "[Insufficient Inventory]", "c": "[ERP Error]"}
    books = make_books(
        delivery_errors=[{"txn_key": k, "message": m} for k, m in tags.items()]
    )
    sync.release_posting_errors(books, SETTINGS)
    assert rows(books["delivery_errors"], "txn_key") == [("a",), ("b",)]
    sync.release_posting_errors(
        books, replace(SETTINGS, retry_classes=("unmapped", "no_stock"))
    )
    assert books["delivery_errors"].isEmpty()
