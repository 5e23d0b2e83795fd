"""Test that carrying rejected POS lines over between loads does not change counts or results."""

from dataclasses import replace

from tests.tables import settings_after_hours, rows
from tillbook.plans import sync

STORE_MAP = [{"warehouse": "W1"}, {"warehouse": "W1", "duty_type": "DP"}]


def make_ticket(number, **columns):
    return {"transaction_id": number, "seq": number, "item_line_id": 1} | columns


def load(books, offset_hours, **overrides):
    """Ingest POS lines `offset_hours` after the default run time and return positive counters."""
    sync.ingest_pos_lines(
        books, replace(settings_after_hours(offset_hours), **overrides)
    )
    log_df = books["run_log"].filter(f"hour(run_at) = {6 + offset_hours} AND total > 0")
    return dict(rows(log_df, "outcome", "total"))


def test_carried_lines_are_not_rewritten_and_count_as_duplicates_once(
    make_books, add_rows
):
    excluded = make_ticket(1, trans_type="DP")
    unmapped = make_ticket(2, store="9")
    books = make_books(
        store_map=STORE_MAP,
        pos_lines=[excluded, unmapped, make_ticket(3, trans_type="DP")],
    )
    assert load(books, 0) == {"excluded": 2, "unmapped": 1}
    (initial_dir,) = books.folders("carried_lines")

    reuploaded = excluded | {"transaction_id": 4, "item_duty": "DutyPaid"}
    add_rows(books, pos_lines=[reuploaded, unmapped, make_ticket(5, store="9")])
    assert load(books, 1) == {"new": 1, "excluded": 2, "unmapped": 2}
    assert load(books, 2) == {"duplicate": 2, "excluded": 1, "unmapped": 2}
    add_rows(books, pos_lines=[excluded])
    assert load(books, 3) == {"duplicate": 2, "excluded": 1, "unmapped": 2}
    assert books.folders("carried_lines")[0] == initial_dir
    assert rows(books["carried_lines"], "transaction_id") == [(1,), (2,), (3,), (5,)]


def test_store_map_or_fee_sku_change_reprocesses_all_carried_lines(
    make_books, add_rows
):
    lines = [make_ticket(1, trans_type="DP", sku="LEVY"), make_ticket(2, store="9")]
    books = make_books(store_map=STORE_MAP, pos_lines=lines)
    assert load(books, 0) == {"excluded": 1, "unmapped": 1}
    add_rows(books, store_map=[{"warehouse": "W9", "store_no": 9}])
    assert load(books, 1) == {"new": 1, "excluded": 1}
    assert load(books, 2, fee_sku="LEVY") == {"new": 1, "duplicate": 1}
    assert rows(books.ledger(), "txn_key") == [("1T1",), ("9T2",)]
    assert books["carried_lines"].isEmpty()


def test_corrected_pos_line_supersedes_carried_version(make_books, add_rows):
    books = make_books(
        store_map=STORE_MAP,
        pos_lines=[make_ticket(1, store="9"), make_ticket(2, store="9")],
    )
    assert load(books, 0) == {"unmapped": 2}
    add_rows(books, pos_lines=[make_ticket(1)])
    assert load(books, 1) == {"new": 1, "unmapped": 1}
    assert rows(books["carried_lines"], "transaction_id") == [(2,)]


def test_postponed_lines_are_ingested_on_next_run(make_books):
    books = make_books(
        store_map=STORE_MAP,
        pos_lines=[make_ticket(1), make_ticket(2), make_ticket(3, store="9")],
    )
    assert load(books, 0, batch_size=1) == {"new": 1, "postponed": 1, "unmapped": 1}
    assert load(books, 1) == {"new": 1, "duplicate": 1, "unmapped": 1}
