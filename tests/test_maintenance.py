"""Test that maintenance jobs are idempotent and apply only the changes they report."""

import json

import pytest

from tests.tables import SETTINGS, to_multiset, get_stage_counters, rows, write_table
from tillbook import Books
from tillbook.plans import maintenance, sync
from tillbook.queries.maintenance import ledger_key_sample


def index_by_key(df, key="ledger_id"):
    records = df.collect()
    assert len({row[key] for row in records}) == len(records)
    return {row[key]: row.asDict() for row in records}


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (maintenance.backfill_doc_entry, "doc_entry"),
        (maintenance.backfill_ticket_no, "ticket_no"),
        (maintenance.backfill_duty_type, "duty_type"),
        (maintenance.backfill_sales_tax, "sales_tax"),
        (maintenance.repair_duty_type, "duty_type"),
    ],
)
def test_repair_persists_reported_changes_and_is_idempotent(
    spark, messy_dir, job, column
):
    books = Books(spark, messy_dir)
    before = index_by_key(books.ledger())
    reported = before | index_by_key(job(books, SETTINGS))
    expected = {
        key: line | {column: reported[key][column]} for key, line in before.items()
    }
    assert index_by_key(books.ledger()) == expected != before
    job(books, SETTINGS)
    assert index_by_key(books.ledger()) == expected


def test_migration_treats_literal_df_as_duty_paid_and_falls_back_to_trans_type(
    make_books,
):
    books = make_books(
        pos_lines=[
            {"item_duty": "DF"},
            {"seq": 4},
            {"seq": 4, "store": "2", "item_duty": None},
        ],
        legacy_ledger=[
            {},
            {"seq": 2, "trans_type": "DP"},
            {"seq": 3, "trans_type": None},
            {"seq": 4},
        ],
    )
    upgraded_df = maintenance.upgrade_legacy_ledger(books, SETTINGS)
    assert rows(upgraded_df, "seq", "duty_type") == [
        (1, "DP"),
        (2, "DP"),
        (3, "DF"),
        (4, None),
    ]
    expected_unfilled = {"duty_type": 1, "sales_tax": 0, "ticket_no": 2, "doc_entry": 4}
    assert get_stage_counters(books, "unfilled") == expected_unfilled
    assert rows(maintenance.upgrade_legacy_ledger(books, SETTINGS)) == rows(upgraded_df)


def test_rekeying_cascades_to_errors_and_payments_but_skips_orphans(make_books):
    books = make_books(
        sales_ledger=[{"txn_key": "S1T1"}, {"txn_key": "S1T1", "line_no": 2}],
        delivery_errors=[{"txn_key": "S1T1", "message": "x"}],
        store_payments=[{"txn_key": "S1T1"}, {"txn_key": "S9T9"}],
    )
    assert (
        rows(ledger_key_sample(books.spark, books.source_dir), "txn_key")
        == [("S1T1",)] * 2
    )
    maintenance.rekey_transactions(books, SETTINGS)
    assert (
        rows(ledger_key_sample(books.spark, books.state_dir), "txn_key")
        == [("1T1",)] * 2
    )
    assert rows(books.ledger(), "txn_key") == [("1T1",)] * 2
    assert rows(books["delivery_errors"], "txn_key") == [("1T1",)]
    assert rows(books["store_payments"], "txn_key") == [("1T1",), ("S9T9",)]
    expected_changed = {"sales_ledger": 2, "delivery_errors": 1, "store_payments": 1}
    assert get_stage_counters(books, "rows_changed") == expected_changed
    assert [
        json.loads(line)["txn_key"] for line in get_stage_counters(books, "sample")
    ] == ["1T1"] * 2
    assert maintenance.rekey_transactions(books, SETTINGS).isEmpty()


def test_schema_evolution_adds_missing_columns_and_tables_and_preserves_data(
    spark, tmp_path
):
    write_table(tmp_path / "sales_ledger.parquet", "legacy_ledger", [{"ticket_no": ""}])
    write_table(tmp_path / "store_payments.parquet", "store_payments", [{}])
    for _ in range(2):
        books = Books(spark, str(tmp_path), f"{tmp_path}/state")
        ledgers_df = maintenance.evolve_tables(books, SETTINGS)
        assert rows(ledgers_df, "source", "ticket_no", "sales_tax") == [
            ("sales_ledger", "", None)
        ]
        assert "sales_tax" in spark.read.parquet(*books.folders("sales_ledger")).columns
        tables = ("store_payments", "tender_map", "daily_invoices")
        row_counts = [books[table].count() for table in tables]
        assert row_counts == [1, 0, 0]


def test_archived_lines_remain_visible_to_ingest_and_repairs(spark, messy_dir):
    baseline = Books(spark, messy_dir)
    archived = Books(spark, messy_dir)
    archived_count = maintenance.archive_ledger(archived, SETTINGS).count()
    assert (
        0
        < archived_count
        == baseline.ledger().count() - archived["sales_ledger"].count()
    )
    for books in (baseline, archived):
        sync.ingest_pos_lines(books, SETTINGS)
        maintenance.backfill_ticket_no(books, SETTINGS)
    assert len(index_by_key(archived.ledger())) == baseline.ledger().count()
    with_archive, without_archive = (
        b.ledger().drop("ledger_id").collect() for b in (archived, baseline)
    )
    assert to_multiset(with_archive) == to_multiset(without_archive)
