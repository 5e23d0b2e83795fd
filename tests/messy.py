"""Generate a small synthetic dataset with frequent data quality issues and edge cases.

Low-cardinality values produce key collisions, timestamp ties and case or whitespace variants.
"""

import json
from datetime import datetime, timedelta
from itertools import product
from random import Random

from tests.tables import accepted_response, rejected_response

DAYS = [
    datetime(2025, 2, 28),
    *(datetime(2025, 3, day) for day in (1, 9, 16, 17, 23, 24, 30, 31)),
]
# 02:30 does not exist on 9 March in the test session's time zone.
TIMES = [timedelta(0), timedelta(hours=2.5), timedelta(days=1, microseconds=-1)]
WAREHOUSES = ["W1", "w1", " W2", "W2\t", "W3", "DEPOT", "depot "]
SKUS = ["A", "B", "C", "D", "E", "a", "A ", "FEE", " fee\n", "SVC", "svc ", "Ñ"]
MONEY_VALUES = [
    "10",
    "0.0001",
    "0.0003",
    "2.345",
    "-2.355",
    "0.004",
    "0",
    "-7.5",
    "1234567.8901",
]
TENDER_MAP = [
    ("CASH", "100", "Cash"),
    ("cash", "999", "Check"),
    ("COINS", "101", "CASH"),
    ("VISA", "1", "CreditCard"),
    ("MASTER", " 01", "creditcard"),
    ("CHEQUE", "200", "Check"),
    ("WIRE", "200", "Transfer"),
    ("PILOT", "4.5", "CreditCard"),
    ("BLANK", "\t", "Cash"),
    ("POINTS", "300", "Loyalty"),
]
ERROR_MESSAGES = [
    "[Insufficient Inventory] short",
    "[Insufficient Inventory] short\nagain",
    "[Sin Mapeo] no till",
    "[ERP Error] INSUFFICIENT inventory",
    "by hand: [ERP Error]",
    "[erp error] other case",
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "<html>",
    "{}",
    "[]",
    '{"error": {"code": 1}}',
    '{"DocNum": 1}',
]


class _MessyRandom(Random):
    def mostly(self, default, *alternatives, share=0.15):
        return self.choice(alternatives) if self.random() < share else default

    def some(self, rows, share):
        return [row for row in rows if self.random() < share]

    def body(self, payload):
        text = json.dumps(payload)
        return self.mostly(
            text, text[:-9], text[:-1], f"{text} x", *MALFORMED_BODIES, share=0.08
        )


def generate_messy_tables(seed, num_tickets=260):
    """Generate rows for every source table, keyed by table name."""
    rng = _MessyRandom(seed)
    uploads = [
        _make_pos_lines(rng, transaction_id) for transaction_id in range(num_tickets)
    ]
    uploads += [
        [
            line
            | {"transaction_id": num_tickets + n, "qty": rng.mostly(line["qty"], 9)}
            for line in original
        ]
        for n, original in enumerate(rng.some(uploads, 0.1))
    ]
    lines = [line for upload in uploads for line in upload]
    ledger = [
        line
        for upload in rng.some(uploads, 0.8)
        for line in _make_ledger_lines(rng, upload)
    ]
    ledger += rng.some(ledger, 0.04)
    tenders = [tender for upload in uploads for tender in _make_tenders(rng, upload[0])]
    responses = [
        _make_response(rng, rng.choice(ledger), response_id)
        for response_id in range(num_tickets)
    ]
    return {
        "pos_lines": rng.some(lines, 0.95) + rng.some(lines, 0.1),
        "pos_tenders": tenders + rng.some(tenders, 0.1),
        "store_map": _make_store_map(rng),
        "tender_map": [
            dict(tender_id=i, account=a, payment_type=t) for i, a, t in TENDER_MAP
        ],
        "sales_ledger": ledger,
        "legacy_ledger": rng.some(ledger, 0.3),
        "delivery_errors": _make_errors(rng, ledger),
        "store_payments": [
            _make_payment(rng, tender) for tender in rng.some(tenders, 0.5)
        ],
        "daily_invoices": _make_register(rng),
        "erp_stock": [_make_stock(rng, sku) for sku in SKUS[:-2]],
        "erp_documents": [
            _make_document(rng, doc_kind, doc_entry)
            for doc_kind, doc_entry in rng.some(
                product(["delivery", "return"], range(1, 200)), 0.95
            )
        ],
        "erp_responses": responses + rng.some(responses, 0.1),
        "erp_next_replies": [
            _make_response(rng, line, None) | {"attempt": rng.mostly(1, 2)}
            for line in ledger * 2
        ],
    }


def _make_pos_lines(rng, transaction_id):
    net_amount = rng.choice(MONEY_VALUES)
    ticket = {
        "transaction_id": transaction_id,
        "store": rng.mostly(
            rng.choice("1234"), "01", " 2 ", "11", "x", "", None, "9999999999"
        ),
        "drawer": rng.mostly(rng.choice(["T", "1T"]), "t", "T ", " T"),
        "seq": rng.randrange(60),
        "ticket": rng.randrange(4),
        "sold_at": rng.choice(DAYS) + rng.choice(TIMES),
        "trans_type": rng.mostly(rng.choice(["DF", "DP"]), "dp", "df", "XX"),
        "net_amount": rng.mostly(net_amount, None),
        "grand_amount": rng.mostly(net_amount, None, *MONEY_VALUES, share=0.6),
    }
    action = rng.mostly("SELL", "RETURN", share=0.25)
    return [
        {
            **ticket,
            "item_line_id": line_id,
            "line_no": rng.mostly(line_id, 1),
            "view_type": rng.mostly(
                "retailTransactionStockView", "Other", None, share=0.04
            ),
            "txn_category": rng.mostly("Sale", " ", None, share=0.04),
            "item_action": rng.mostly(action, "sell", "Return", "VOID", None),
            "sku": rng.mostly(rng.choice(SKUS), "\t", None, share=0.04),
            "description": rng.choice([None, "", 'gin, 12"\n限定', "toffee"]),
            "item_duty": rng.choice(
                ["DutyFree", "DutyPaid", "DP", "dutyfree ", "df", "", None]
            ),
            "qty": rng.choice([1, 1, 2, 3, -1, 0, "0.5", 8]),
            "list_price": rng.choice(MONEY_VALUES),
            "amount": rng.choice(MONEY_VALUES),
            "amount_ex_tax": rng.choice(MONEY_VALUES),
            "tax_code": rng.choice(["T0", "t0", None]),
            "return_drawer": rng.choice(["T", "t", "1T", None]),
            "return_ticket": rng.choice(["0", "1", "2", "3", "03", "-1", None]),
        }
        for line_id in range(1, rng.randint(2, 5))
    ]


def _make_ledger_lines(rng, upload):
    first_line = upload[0]
    store = first_line["store"] or "0"
    doc_num = rng.mostly(rng.randrange(1, 200), None, None, -1, -2, 0, share=0.3)
    doc_entry = (
        rng.mostly(doc_num, None, 99999999, 7) if doc_num and doc_num > 0 else None
    )
    txn_key = f"{rng.mostly('', 'S', share=0.05)}{store}{first_line['drawer']}{first_line['seq']}"
    return [
        {
            **line,
            "txn_key": rng.mostly(txn_key, txn_key.lower(), share=0.03),
            "company_id": rng.choice(["3", " +4", "x"]),
            "store": rng.mostly(store, "2", share=0.03),
            "sold_at": rng.mostly(line["sold_at"], *DAYS, share=0.05),
            "sku": line["sku"] or "B",
            "is_return": (line["item_action"] or "").upper() == "RETURN",
            "doc_num": rng.mostly(doc_num, None, -1, share=0.02),
            "doc_entry": rng.mostly(doc_entry, None, share=0.03),
            "trans_type": rng.mostly(line["trans_type"], None, share=0.05),
            "duty_type": rng.choice(["DF", "DF", "DP", "dp", None]),
            "sales_tax": rng.choice([None, *MONEY_VALUES]),
            "ticket_no": rng.choice(["S1", " ", "", None]),
            "warehouse": rng.mostly(None, "", " ", *WAREHOUSES, share=0.3),
            "return_drawer": line["return_drawer"] or "0",
            "return_ticket": line["return_ticket"] or "-1",
        }
        for line in rng.some(upload, 0.9)
    ]


def _make_store_map(rng):
    tills = product([0, 1, 2, 3, 4, 11], ["T", "1T"], ["DF", "DP"])
    return [
        {
            "store_no": store,
            "drawer": rng.mostly(drawer, drawer.lower()),
            "duty_type": rng.mostly(duty_type, duty_type.lower()),
            "warehouse": rng.mostly(rng.choice(WAREHOUSES), " ", share=0.03),
            "card_code": rng.mostly(f"C{store}", "C1"),
            "company_id": rng.choice(["3", " +4", "-5", "x", "1.0", "2147483648"]),
        }
        for store, drawer, duty_type in rng.some(tills, 0.9)
        for _ in range(rng.randint(1, 4))
    ]


def _make_errors(rng, ledger):
    failed_lines = rng.some([line for line in ledger if line["doc_num"] == -1], 0.5)
    lines = [
        line
        | {"line_no": rng.mostly(line["line_no"], 9), "qty": rng.choice([1, -2, 0, 5])}
        for line in failed_lines + rng.some(ledger, 0.02)
    ]
    deduplicated = {(line["txn_key"], line["line_no"]): line for line in lines}
    return [
        line | {"message": rng.choice(ERROR_MESSAGES)} for line in deduplicated.values()
    ]


def _make_tenders(rng, line):
    tender_ids = [row[0] for row in TENDER_MAP]
    return [
        {
            "transaction_id": rng.mostly(line["transaction_id"], -1, share=0.03),
            "txn_key": f"{line['store']}{line['drawer']}{line['seq']}",
            "tender_id": rng.mostly(
                rng.choice(tender_ids[:7]), *tender_ids, "Visa", "GIFT", "", None
            ),
            "amount": rng.choice([line["grand_amount"] or 1, *MONEY_VALUES]),
            "currency": rng.choice(["USD", "usd", "", None]),
            "line_type": rng.mostly("TenderMerch", "TenderChange", "tendermerch", None),
            "is_change": rng.mostly(False, True, None, None, share=0.3),
            "site": rng.mostly("S", None),
            "drawer": rng.mostly(line["drawer"], "t", None, share=0.05),
            "business_date": (
                line["sold_at"] + timedelta(rng.mostly(0, -1, 1, 2))
            ).date(),
        }
        for _ in range(rng.randrange(5))
    ]


def _make_payment(rng, tender):
    return tender | {
        "txn_key": rng.mostly(tender["txn_key"], tender["txn_key"].lower(), "lost"),
        "is_change": bool(tender["is_change"]),
        "amount": rng.mostly(tender["amount"], None),
        "business_date": rng.mostly(tender["business_date"], None, share=0.05),
    }


def _make_register(rng):
    keys = product(["C1", "C2", "C3", "C4", "c1"], DAYS, ["DF", "DP", "df"])
    return [
        {
            "card_code": card_code,
            "business_date": day.date(),
            "trans_type": trans_type,
            "branch_id": rng.choice([3, 0, -5]),
            "doc_num": rng.choice([5, 6, 7, 8, -1, 0, None]),
            "doc_entry": rng.mostly(50, None),
            "payment_doc_num": rng.mostly(None, 70),
            "message": rng.choice([None, "old"]),
        }
        for card_code, day, trans_type in rng.some(keys, 0.45)
    ]


def _make_stock(rng, sku):
    entries = [
        dict(rng.some(entry.items(), 0.9))
        for entry in (
            {
                "WarehouseCode": rng.choice([*WAREHOUSES, "W2", "", None]),
                "InStock": rng.choice([0, 2, 4.5, 9]),
                "Committed": rng.choice([0, 0, 1.0001, 3]),
            }
            for _ in range(9)
        )
    ]
    return {"sku": sku, "body": rng.body({"ItemWarehouseInfoCollection": entries})}


def _make_document(rng, doc_kind, doc_entry):
    def sample_fields(**fields):
        return dict(rng.some(fields.items(), 0.9))

    lines = [
        sample_fields(
            LineNum=rng.randrange(5),
            ItemCode="A",
            LineStatus=rng.choice(["bost_Open", "bost_Close", "BOST_CLOSE", None]),
        )
        for _ in range(rng.mostly(rng.randint(1, 4), 0, share=0.03))
    ]
    expenses = [
        sample_fields(
            ExpenseCode=rng.choice([1, 2]),
            LineTotal=rng.choice([2.34, 10, 0.0001]),
            TaxCode=rng.choice(["X", "", None]),
            DistMethod="dNone",
            Billable="tYES",
            VatGroup=rng.choice(["V", None]),
        )
        for _ in range(rng.randrange(4))
    ]
    payload = sample_fields(DocumentLines=lines, DocumentAdditionalExpenses=expenses)
    doc_num = rng.mostly(doc_entry, doc_entry + 1, share=0.05)
    return {
        "doc_kind": doc_kind,
        "doc_entry": doc_entry,
        "doc_num": doc_num,
        "body": rng.body(payload),
    }


def _make_response(rng, line, response_id):
    response = rng.choice(
        [
            accepted_response(rng.randint(1, 3)),
            rejected_response('no "such"\nitem ñ'),
            rejected_response(""),
        ]
    )
    wrong_type_bodies = [
        '{"DocEntry": 1.5, "DocNum": 1}',
        '{"DocEntry": "1", "DocNum": 1}',
    ]
    doc_kinds = [
        "delivery",
        "delivery",
        "return",
        "invoice",
        "invoice",
        "credit_note",
        "payment",
        "x",
    ]
    return {
        "response_id": response_id,
        "doc_kind": rng.choice(doc_kinds),
        "txn_key": rng.mostly(line["txn_key"], None),
        "card_code": rng.mostly(f"C{line['store']}", None),
        "business_date": line["sold_at"].date(),
        "trans_type": line["trans_type"],
        "received_at": rng.choice(DAYS[-3:]),
        "http_status": rng.mostly(response["http_status"], 0, 200, 299, 300, 502),
        "body": rng.mostly(
            response["body"],
            response["body"][:-1],
            *wrong_type_bodies,
            *MALFORMED_BODIES,
        ),
    }
