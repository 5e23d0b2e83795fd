"""Test that jobs avoid unnecessary shuffles of wide rows when broadcast joins are disabled."""

import pytest

from tests.tables import SETTINGS, rows, stock
from tillbook.operators import keyed, sieve
from tillbook.plans import loading, sync

STORE_MAP = [{"warehouse": "W1"}, {"warehouse": "w2"}]
MANY_ROWS = 200
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "2",
}


@pytest.fixture
def written(spark, configured, monkeypatch):
    """Capture the DataFrames written during a test, planned as if all tables were large."""
    dfs, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def capture_write(df):
        dfs.append(df)
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(capture_write))
    with configured(NO_BROADCAST_CONF):
        yield dfs


def count_shuffled_rows(dfs, *columns):
    """Count the rows shuffled to compute `dfs`, in exchanges that include all of `columns`."""

    def find_exchanges(node):
        if node.nodeName() == "Exchange":
            if all(f"{name}:" in node.schema().catalogString() for name in columns):
                yield node
        children = node.children()
        for n in range(children.size()):
            yield from find_exchanges(children.apply(n))

    plans = (df._jdf.queryExecution().executedPlan() for df in dfs)
    return sum(
        node.execute().count() for plan in plans for node in find_exchanges(plan)
    )


@pytest.mark.parametrize("words", [sieve.WORDS, 1])
def test_sparse_lookup_join_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    lines = spark.range(600).selectExpr("id", "nullif(id % 300, 7) AS key")
    lookup_df = spark.range(40).selectExpr("nullif(id % 30, 3) AS key", "id AS value")
    for how in ("left", "inner", "left_semi", "left_anti"):
        expected = rows(keyed.lookup_join(lines, lookup_df, ["key"], how))
        assert (
            rows(sieve.sparse_lookup_join(lines, lookup_df, ["key"], how)) == expected
        )
    with pytest.raises(TypeError):
        sieve.split_by_bloom_filter(
            lines, lookup_df.selectExpr("int(key) AS key"), ["key"]
        )


def test_sync_preserves_nulls_without_joining_back_to_ledger(make_books, written):
    nulls = {"trans_type": None, "duty_type": None}
    lines = [
        {"txn_key": n, "description": n, **(nulls if n % 2 else {})}
        for n in range(MANY_ROWS)
    ]
    lines[1]["sku"], lines[3]["drawer"] = "sold out", "unmapped"
    books = make_books(
        store_map=STORE_MAP,
        erp_stock=[stock(W1=1)],
        sales_ledger=lines,
        delivery_errors=[{"txn_key": 0, "message": "unknown"}],
    )
    before = rows(books.ledger().drop("doc_num", "warehouse"))
    sync.sync_sales(books, SETTINGS)

    assert rows(books.ledger().drop("doc_num", "warehouse")) == before
    line_states = [
        row[1:] for row in rows(books.ledger(), "ledger_id", "doc_num", "warehouse")
    ]
    ready, failed = (None, "W1"), (-1, None)
    assert line_states == [(None, None), failed, ready, failed] + [ready] * (
        MANY_ROWS - 4
    )
    # Each line is shuffled for the header join and the till join. Only the three lines with
    # errors are shuffled more often.
    assert count_shuffled_rows(written, "description") < 2.1 * MANY_ROWS


def test_load_shuffles_wide_rows_only_for_uploads_with_new_lines(make_books, written):
    line_nos = [-1, 0, 63, 64, 127]
    uploads = range(MANY_ROWS)
    keys = [(f"1T{n}", line) for n in uploads for line in line_nos]
    new_keys = [("1T0", -1), ("1T0", 64), (f"1T{MANY_ROWS - 1}", 63)]
    books = make_books(
        store_map=STORE_MAP,
        pos_lines=[
            dict(transaction_id=n, seq=n, line_no=k) for n in uploads for k in line_nos
        ],
        sales_ledger=[
            dict(txn_key=key, line_no=k) for key, k in keys if (key, k) not in new_keys
        ],
    )
    assert (
        rows(loading.plan_load(books, SETTINGS).lines, "txn_key", "line_no") == new_keys
    )
    assert count_shuffled_rows(written, "description") <= 2 * len(line_nos)
