"""Test running stock, contention groups and transfers against a sequential reference model."""

from collections import Counter
from datetime import timedelta
from random import Random

import pytest

from tests.rehearsal import get_pending_transactions, get_stock_levels
from tests.tables import NOON, rows, run_reference_sql, stock, write_tables
from tillbook.queries import posting

NO_STOCK_TAG = "[Insufficient Inventory]"


@pytest.fixture(scope="module")
def scarce_dir(tmp_path_factory):
    """Write a dataset where three stores compete for a few SKUs in a shared warehouse."""
    rng = Random(4)
    ledger = [
        {
            **header,
            "line_no": line,
            "sku": rng.choice("ABC"),
            "qty": rng.choice([1, 2, "0.5", 3]),
        }
        for header in (
            {
                "txn_key": f"k{number}",
                "store": rng.choice("123"),
                "sold_at": NOON + timedelta(minutes=rng.randrange(30)),
                "is_return": rng.random() < 0.15,
            }
            for number in range(45)
        )
        for line in range(rng.randint(1, 3))
    ]
    return write_tables(
        tmp_path_factory.mktemp("scarce"),
        sales_ledger=ledger,
        store_map=[
            {"store_no": n, "warehouse": w} for n in (1, 2, 3) for w in (f"W{n}", "Z")
        ],
        erp_stock=[stock(sku, W1=3, W2=2, W3=4, Z=9) for sku in "ABC"],
    )


@pytest.fixture(scope="module")
def chain_dir(tmp_path_factory):
    """Write a dataset whose sales form a dependency chain across stores.

    Each sale needs the last unit of two SKUs and shares one of them with the next sale.
    """
    ledger = [
        {
            "txn_key": f"k{n:02}",
            "store": 1 + n // 3,
            "line_no": line,
            "sku": f"S{n + line}",
        }
        for n in range(15)
        for line in (0, 1)
    ]
    return write_tables(
        tmp_path_factory.mktemp("chain"),
        sales_ledger=ledger,
        store_map=[{"store_no": n, "warehouse": "Z"} for n in range(1, 6)],
        erp_stock=[stock(f"S{n}", Z=1) for n in range(16)],
    )


@pytest.fixture(scope="module")
def hot_depot_dir(tmp_path_factory):
    """Write a dataset where twelve stores sell one SKU from a warehouse that runs out halfway."""
    ledger = [{"txn_key": f"k{n:03}", "store": 1 + n % 12} for n in range(300)]
    return write_tables(
        tmp_path_factory.mktemp("hot_depot"),
        sales_ledger=ledger,
        store_map=[{"store_no": n, "warehouse": "Z"} for n in range(1, 13)],
        erp_stock=[stock(Z=150)],
    )


def simulate_sequential_posting(data_dir):
    outcomes = {
        row["txn_key"]: row
        for row in run_reference_sql(data_dir, "transaction_outcomes")
    }
    stock_levels = get_stock_levels(data_dir)
    for key, lines in get_pending_transactions(data_dir).items():
        kind = outcomes[key]["doc_kind"]
        outcome = outcomes[key]["outcome"]
        if outcome not in ("ready", "no_stock"):
            yield key, kind, outcome, None
            continue
        goods_lines = [line for line in lines if not line["is_fee"]]
        warehouses = []
        for line in goods_lines:
            skip_stock_check = (
                kind == "return" or line["assigned"] or line["is_service"]
            )
            in_stock = [
                w
                for w in line["options"]
                if stock_levels[line["sku"], w.upper()] >= line["qty"]
            ]
            warehouses += (line["options"] if skip_stock_check else in_stock)[:1]
        if len(warehouses) < len(goods_lines):
            yield key, kind, "no_stock", None
            continue
        for line, warehouse in zip(goods_lines, warehouses, strict=True):
            stock_levels[line["sku"], warehouse.upper()] += abs(line["qty"]) * (
                1 if kind == "return" else -1
            )
        yield key, kind, "ready", ",".join(warehouses)


def test_transfers_fulfill_whole_transactions_and_prioritize_cheapest_day(
    spark, tmp_path
):
    next_day = NOON + timedelta(days=1)
    out_of_stock_lines = [
        {"txn_key": "crowded 1", "qty": 2},
        {"txn_key": "crowded 2", "qty": 2},
        {"txn_key": "hopeless"},
        {"txn_key": "hopeless", "line_no": 2, "sku": "nowhere"},
        {"txn_key": "last of its day", "qty": 3, "sold_at": next_day},
    ]
    data_dir = write_tables(
        tmp_path,
        store_map=[
            *({"store_no": n, "warehouse": f"W{n}"} for n in (1, 2, 3)),
            {"store_no": 2, "warehouse": "PAID", "duty_type": "DP"},
        ],
        erp_stock=[stock(W1=-1, W2=5, W3=2, PAID=100)],
        sales_ledger=[
            *out_of_stock_lines,
            {"txn_key": "needs its own", "store": "2", "qty": 2},
        ],
        delivery_errors=[
            line | {"message": NO_STOCK_TAG} for line in out_of_stock_lines
        ],
    )
    plan = posting.stock_transfer_plan(spark, data_dir)
    assert rows(plan) == [("A", "W2", "W1", 3, 1, 1), ("A", "W3", "W1", 1, 1, 1)]


def test_transfers_do_not_exceed_available_stock_or_shortfall(spark, sample_dir):
    plan = posting.stock_transfer_plan(spark, sample_dir).collect()
    outbound, inbound = Counter(), Counter()
    for transfer in plan:
        assert transfer.quantity > 0 and transfer.transactions > 0
        outbound[transfer.sku, transfer.from_warehouse] += transfer.quantity
        inbound[transfer.sku, transfer.to_warehouse] += transfer.quantity
    stock_levels = get_stock_levels(sample_dir)
    shortfall_rows = run_reference_sql(sample_dir, "stock_shortfall")
    shortfalls = {
        (row["sku"], row["warehouse"]): row["shortfall"] for row in shortfall_rows
    }
    assert plan and not outbound.keys() & inbound.keys()
    assert all(
        units <= stock_levels[stock_key] for stock_key, units in outbound.items()
    )
    assert all(units <= shortfalls[stock_key] for stock_key, units in inbound.items())
