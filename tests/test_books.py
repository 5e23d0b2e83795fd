"""Test that state commits are atomic and scratch storage is accessible to executors."""

from os.path import relpath
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error

from tests.tables import SETTINGS, reopen_books, rows
from tillbook import Books, Settings
from tillbook.sources import books as books_module
from tillbook.sources.scratch import (
    materialize,
    new_scratch_path,
    scratch_scope,
    run_concurrently,
)


def test_commit_is_visible_to_new_readers_but_not_existing_dataframes(make_books):
    books = make_books(sales_ledger=[{}], store_payments=[{}])
    snapshot_df = books["sales_ledger"]
    books.commit(
        replace={"sales_ledger": snapshot_df.withColumn("doc_num", lit(5))},
        append={
            "store_payments": books["store_payments"].withColumn("payment_id", lit(2))
        },
    )
    reopened = reopen_books(books)
    assert rows(reopened["sales_ledger"], "doc_num") == [(5,)]
    assert rows(reopened["store_payments"], "payment_id") == [(1,), (2,)]
    assert rows(reopened.added("store_payments"), "payment_id") == [(2,)]
    assert rows(snapshot_df, "doc_num") == [(None,)]


def test_commit_is_atomic_when_one_table_write_fails(make_books):
    books = make_books(sales_ledger=[{}], store_payments=[{}])
    failing_df = books["store_payments"].withColumn("site", raise_error(col("txn_key")))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        books.commit(
            {
                "sales_ledger": books["sales_ledger"].limit(0),
                "store_payments": failing_df,
            }
        )
    assert (
        books["sales_ledger"].count()
        == reopen_books(books)["sales_ledger"].count()
        == 1
    )


def test_commit_from_stale_state_is_rejected(make_books):
    books = make_books(sales_ledger=[{}])
    stale = reopen_books(books)
    books.commit(append={"sales_ledger": books["sales_ledger"]})
    with pytest.raises(FileExistsError):
        stale.commit(replace={"sales_ledger": stale["sales_ledger"].limit(0)})
    assert reopen_books(books)["sales_ledger"].count() == 2


def test_dry_run_reads_state_dir_without_modifying_it(spark, make_books):
    books = make_books(sales_ledger=[{}], store_payments=[{}])
    books.commit(append={"sales_ledger": books["sales_ledger"]})
    dry_run = Books(spark, books.state_dir)
    dry_run.commit(append={"sales_ledger": dry_run["sales_ledger"]})
    assert (dry_run["sales_ledger"].count(), dry_run["store_payments"].count()) == (
        4,
        1,
    )
    assert reopen_books(books)["sales_ledger"].count() == 2


def test_relative_paths_are_stored_as_absolute(spark, make_books, tmp_path):
    source = make_books(sales_ledger=[{}]).source_dir.removeprefix("file:")
    books = Books(spark, relpath(source), relpath(tmp_path))
    books.commit(append={"sales_ledger": books["sales_ledger"]})
    base_dir, append_dir = Books(spark, str(tmp_path)).folders("sales_ledger")
    assert base_dir.startswith(f"file:{source}/") and append_dir.startswith(
        f"file:{tmp_path}/"
    )


def test_repeated_appends_are_compacted(spark, make_books, monkeypatch):
    monkeypatch.setattr(books_module, "MERGED_APPENDS", 2)
    books = make_books(erp_stock=[{"sku": "0"}])
    dir_counts = []
    for number in range(1, 6):
        books.commit(append={"erp_stock": spark.sql(f"SELECT '{number}' sku, '' body")})
        dir_counts.append(len(books.folders("erp_stock")))
    assert dir_counts == [2, 2, 3, 2, 3]
    assert rows(books["erp_stock"], "sku") == [(str(number),) for number in range(6)]


def test_table_metadata_is_invalidated_when_table_changes(make_books):
    books = make_books()
    books.commit(notes={"erp_stock.rows": 0, "other": 1})
    assert reopen_books(books).note("erp_stock.rows") == 0
    books.commit({"erp_stock": books["erp_stock"]})
    assert [books.note(name) for name in ("erp_stock.rows", "other")] == [None, 1]


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def get_data_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    unscoped_dir = get_data_dir(materialize(spark.range(1)))
    with scratch_scope(spark):
        (scoped_dir,) = run_concurrently(
            spark, lambda: get_data_dir(materialize(spark.range(1)))
        )
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()


@pytest.mark.parametrize(
    "wrong",
    [
        {"days_back": 0},
        {"batch_size": 0},
        {"retry_classes": ("other",)},
        {"run_at": SETTINGS.run_at.astimezone()},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**{"run_at": SETTINGS.run_at, **wrong})
