"""Test each report on small inputs against hand-computed results that cover every status."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from decimal import Decimal
from hashlib import sha256

import pytest

from tests.tables import (
    DAY,
    NOON,
    accepted_response,
    to_multiset,
    make_document,
    rejected_response,
    stock,
    write_tables,
)
from tillbook.queries.catalog import get_all_queries

STORE_MAP = [{"warehouse": "W1"}]
RUN_DATE = date(2025, 3, 31)
NEXT_DAY = DAY + timedelta(1)
CASES = {}


def register_case(query, expected, **tables):
    CASES[query] = tables, expected


def days_later(days):
    return NOON + timedelta(days)


def ticket(number, **columns):
    return {"transaction_id": number, "seq": number, "ticket": number, **columns}


def make_refund_line(original_ticket, **columns):
    sale_reference = {"return_drawer": "t", "return_ticket": original_ticket}
    return {"is_return": True, "item_action": "RETURN", **sale_reference, **columns}


def make_posted_line(number, **columns):
    return {"txn_key": f"k{number}", "doc_num": number, "doc_entry": number, **columns}


def make_accounts(count):
    return [
        {"store_no": n, "card_code": f"C{n}", "warehouse": "W1"}
        for n in range(1, count + 1)
    ]


def make_taxed_document(doc_entry, tax, **columns):
    return make_document(
        doc_entry, expenses=[{"ExpenseCode": 1, "LineTotal": tax}], **columns
    )


register_case(
    "match_returns",
    pos_lines=[
        ticket(1, ticket=7, sold_at=days_later(-9), qty=50),
        *[ticket(2, ticket=7, sold_at=days_later(-1), qty=2, item_line_id=1)] * 2,
        ticket(3, ticket=7, sold_at=days_later(5)),
    ],
    sales_ledger=[
        make_refund_line(7, qty=-2),
        make_refund_line(7, line_no=2),
        make_refund_line(7, sku="B"),
        make_refund_line(8),
        make_refund_line(-1),
        {},
    ],
    expected=[
        (1, 2, 2, 2, "matched"),
        (2, 2, 2, 3, "over_returned"),
        (3, 2, 0, 1, "not_sold"),
        (4, None, None, None, "not_found"),
        (5, None, None, None, "no_reference"),
    ],
)
register_case(
    "exchange_chains",
    pos_lines=[
        ticket(1),
        ticket(2, **make_refund_line(1)),
        ticket(3, **make_refund_line(2)),
        ticket(4, **make_refund_line(5)),
        ticket(5, store=2, **make_refund_line(1)),
    ],
    expected=[(2, 1, 1, 1), (3, 2, 1, 2), (4, None, 4, 0), (5, None, 5, 0)],
)
register_case(
    "pos_ledger_reconciliation",
    pos_lines=[ticket(1), ticket(2), ticket(9, seq=2, qty=3), ticket(3)],
    sales_ledger=[{"drawer": " t"}, make_posted_line(2, seq=2), {"seq": 4}],
    expected=[
        ("1", "T", 2, 1, "changed", "A", "A", 3, 1, 10, 10, True),
        ("1", "T", 3, 1, "pos_only", "A", None, 1, None, 10, None, False),
        ("1", "T", 4, 1, "ledger_only", None, "A", None, 1, None, 10, False),
    ],
)
register_case(
    "ledger_erp_reconciliation",
    sales_ledger=[
        *(make_posted_line(n, sales_tax="-1.005") for n in range(2, 7)),
        make_posted_line(6, sku="FEE"),
    ],
    erp_documents=[
        make_document(1),
        make_document(3, body="<html>"),
        make_taxed_document(4, 1, statuses=["bost_Open", "bost_Close"]),
        make_taxed_document(5, 2),
        make_taxed_document(6, 1),
    ],
    expected=[
        ("delivery", 1, None, None, 1, 0, "erp_only"),
        ("delivery", 2, 1, 1, None, None, "ledger_only"),
        ("delivery", 3, 1, 1, None, None, "unreadable"),
        ("delivery", 4, 1, 1, 2, 1, "lines_differ"),
        ("delivery", 5, 1, 1, 1, 2, "tax_differs"),
        ("delivery", 6, 1, 1, 1, 1, "agreed"),
    ],
)
register_case(
    "tender_balance",
    pos_lines=[
        ticket(n, grand_amount=due)
        for n, due in enumerate([5, None, 9, 11, "20.01"], 2)
    ],
    pos_tenders=[ticket(n) for n in (1, 3, 4, 5, 6, 6)],
    expected=[
        (1, None, 10, None, "no_lines"),
        (2, 5, None, None, "no_tenders"),
        (3, None, 10, None, "no_total"),
        (4, 9, 10, 1, "overpaid"),
        (5, 11, 10, -1, "underpaid"),
    ],
)
register_case(
    "invoice_payment_variance",
    store_map=make_accounts(2) * 2,
    daily_invoices=[{"doc_num": 1}],
    sales_ledger=[
        make_posted_line(1, sales_tax=2),
        make_posted_line(1, line_no=2, sales_tax=2),
        {"store": 2},
    ],
    store_payments=[
        {"txn_key": "k1", "amount": 30},
        {"txn_key": "k1", "amount": -8, "is_change": True},
        {"amount": 5},
    ],
    expected=[
        ("C1", DAY, "DF", 20, 2, 30, 8, True),
        ("C2", DAY, "DF", 0, 0, 5, 5, False),
    ],
)
register_case(
    "state_integrity",
    sales_ledger=[
        make_posted_line(1),
        make_posted_line(1, doc_num=-1),
        make_posted_line(2, doc_entry=None),
    ],
    delivery_errors=[{"txn_key": key, "message": "x"} for key in ("k1", "k2", "k3")],
    store_payments=[{"txn_key": key} for key in ("k1", "K1", "K1")],
    expected=[
        ("half_posted", "k1", 1),
        ("repeated_line", "k1", 1),
        ("missing_entry", "k2", 1),
        ("stale_error", "k2", 1),
        ("orphan_error", "k3", 1),
        ("orphan_payment", "K1", 2),
    ],
)
register_case(
    "double_postings",
    erp_responses=[
        rejected_response("no"),
        accepted_response(7),
        accepted_response(7),
        accepted_response(8),
        accepted_response(9, txn_key="b"),
    ],
    expected=[(4, "delivery", "1T1", "C1", DAY, "DF", 1008, 8, 7)],
)
register_case(
    "validate_pos_totals",
    pos_lines=[
        ticket(number, net_amount=net, grand_amount=grand)
        for number, net, grand in [
            (1, 10, None),
            (2, 20, 20),
            (2, 20, 21),
            (3, 9, 9),
            (4, 10, 11),
        ]
        + [(5, "10.01", "10.02")]
    ],
    expected=[
        (1, "missing_total", 10, 0, 10, None),
        (2, "varying_total", 20, 0, 20, 21),
        (3, "net_mismatch", 10, 0, 9, 9),
        (4, "tax_mismatch", 10, 0, 10, 11),
    ],
)
register_case(
    "transaction_key_collisions",
    pos_lines=[
        {"drawer": "1T"},
        {"store": 11, "drawer": "t"},
        {"store": 11, "transaction_id": 2},
        {"store": 2},
        {"store": 3, "sold_at": days_later(1)},
    ],
    expected=[
        ("txn_key", "11T1", 2, "1,11"),
        ("backfill_key", "T|1", 3, "11,2,3"),
        ("tender_key", "T|2025-03-20|1", 2, "11,2"),
    ],
)
register_case(
    "sequence_gaps",
    pos_lines=[*map(ticket, [3, 4, 10]), ticket(20, store=2), ticket(7, store="")],
    sales_ledger=[{"seq": 6, "drawer": "t "}],
    expected=[("1", "T", 5, 5, 1), ("1", "T", 7, 9, 3)],
)
register_case(
    "daily_sales_rollup",
    sales_ledger=[
        {},
        {"amount": 99},
        {"line_no": 2, "sku": "fee", "amount": -1, "sold_at": days_later(1)},
        {"txn_key": "b", "is_return": True, "amount": -4},
    ],
    expected=[
        ("day", "3", "1", DAY, 2, 10, 4, 0),
        ("day", "3", "1", NEXT_DAY, 1, 0, 0, -1),
        ("store", "3", "1", None, 2, 10, 4, -1),
        ("company", "3", None, None, 2, 10, 4, -1),
        ("total", None, None, None, 2, 10, 4, -1),
    ],
)
register_case(
    "line_tax_report",
    sales_ledger=[
        make_posted_line(1, amount=12, trans_type=None),
        make_posted_line(2, amount=-6, amount_ex_tax=-5, is_return=True),
        make_posted_line(3, sku="FEE"),
        {},
    ],
    expected=[("3", date(2025, 3, 1), "DF", "", 2, 5, 1, -1)],
)
register_case(
    "top_skus_per_store",
    sales_ledger=[
        *({"line_no": n, "sku": sku} for n, sku in enumerate("KJIHGFEDCBA")),
        {"txn_key": "b", "is_return": True, "amount": 3},
        {"txn_key": "c", "sku": "K", "amount": -5},
    ],
    expected=[
        ("1", 1, "K", 15, 2),
        *(("1", rank, sku, 10, 1) for rank, sku in enumerate("BCDEFGHIJ", 2)),
    ],
)
register_case(
    "warehouse_movements",
    sales_ledger=[
        make_posted_line(1, warehouse=" w1", qty=5),
        make_posted_line(2, sku="FEE", is_return=True, sold_at=days_later(1)),
        make_posted_line(2, line_no=2, warehouse="W1", qty=-2, sold_at=days_later(1)),
        make_posted_line(3),
        {"warehouse": "W1"},
    ],
    expected=[
        ("A", "W1", DAY, 5, 0, -5),
        ("A", "W1", NEXT_DAY, 0, 2, -3),
        ("A", "", DAY, 1, 0, -1),
    ],
)
register_case(
    "till_cash_up",
    tender_map=[{"tender_id": "cash", "account": "1", "payment_type": "Cash"}],
    pos_tenders=[
        {},
        {},
        {"amount": -3, "line_type": "TenderChange"},
        {"amount": -4, "business_date": NEXT_DAY},
        {"tender_id": None},
    ],
    expected=[
        ("S", "T", DAY, "", "CASH", 20, 0, -3, 17, 17),
        ("S", "T", NEXT_DAY, "", "CASH", 0, -4, 0, -4, 13),
        ("S", "T", DAY, "", "UNMAPPED", 10, 0, 0, 10, 10),
    ],
)
register_case(
    "audit_sample",
    sales_ledger=[
        *(make_posted_line(n) for n in range(1, 31)),
        make_posted_line(31, is_return=True),
        {},
    ],
    expected=[
        ("k31", "1", "return", 10, 1, 1.0),
        *(
            (f"k{n}", "1", "delivery", 10, 30, 1.5)
            for n in sorted(
                range(1, 31), key=lambda n: sha256(f"k{n}".encode()).digest()
            )[:20]
        ),
    ],
)
register_case(
    "refund_anomalies",
    pos_lines=[
        *map(ticket, range(8)),
        *(
            ticket(number, **make_refund_line(1, sold_at=days_later(1)))
            for number in (8, 9, 10)
        ),
    ],
    expected=[
        ("1", DAY, 8, 0, 0.8, -6.4 / math.sqrt(8 * 0.8 * 0.2), False),
        ("1", NEXT_DAY, 3, 3, 0.1, 2.7 / math.sqrt(3 * 0.1 * 0.9), True),
    ],
)
register_case(
    "duplicate_ledger_lines",
    sales_ledger=[
        {},
        make_posted_line(5, drawer=" t"),
        make_posted_line(6, amount="0.5"),
        {"line_no": 2},
    ],
    expected=[(1, "1T1", 10, 2, "delete"), (3, "k6", Decimal("0.5"), 2, "reverse")],
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield a future per case. Cases run concurrently because query planning dominates runtime."""

    def run_query(query, data_dir):
        return get_all_queries()[query](spark, data_dir).collect()

    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(
                run_query, query, write_tables(tmp_path_factory.mktemp(query), **tables)
            )
            for query, (tables, _) in CASES.items()
        }


@pytest.mark.parametrize("query", CASES)
def test_report_returns_expected_rows(results, query):
    assert to_multiset(results[query].result()) == to_multiset(CASES[query][1])
