"""Helpers for sequential reference runs in DuckDB, one transaction and one round at a time."""

from collections import Counter, defaultdict
from operator import itemgetter

import duckdb
import pyarrow as pa

from tests.tables import run_reference_sql, stock
from tillbook.queries.statements import render_sql
from tillbook.sources.schemas import SOURCE_SCHEMAS

get_day_key = itemgetter("card_code", "business_date", "trans_type")
STATES = {True: "accepted", False: "refused", None: "unanswered"}
DAY_KEY_PREDICATE = "(card_code, business_date, trans_type) = ($1, $2, $3)"


def get_pending_transactions(tables):
    """Return pending transactions in posting order, with candidate warehouses for each line."""
    warehouses_by_till = defaultdict(list)
    for row in sorted(
        run_reference_sql(tables, "warehouse_lists"), key=itemgetter("priority")
    ):
        warehouses_by_till[row["drawer"], row["store_no"], row["duty_type"]].append(
            row["warehouse"]
        )
    transactions = defaultdict(list)
    for line in sorted(run_reference_sql(tables, "pending"), key=itemgetter("place")):
        transactions[line["txn_key"]].append(line)
        store_no = transactions[line["txn_key"]][0]["store_no"]
        warehouses = warehouses_by_till[
            line["drawer"].upper(), store_no, line["duty_type"].upper()
        ]
        line["options"] = [line["assigned"]] if line["assigned"] else warehouses
    return transactions


def get_stock_levels(tables):
    stock_rows = run_reference_sql(tables, "stock_availability")
    return Counter(
        {(row["sku"], row["warehouse"]): row["available"] for row in stock_rows}
    )


def _get_ready_day_keys(days):
    return [
        "|".join(map(str, get_day_key(day))) for day in days if day["status"] == "ready"
    ]
