"""Test that streams process records exactly once across restarts."""

from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.tables import (
    NOON,
    reopen_books,
    rows,
    write_table,
)
from tillbook import Books
from tillbook.streaming.runner import StreamingUpsertTable

STORE_MAP = [{"warehouse": "W1"}]
WEEKS_AGO = NOON - timedelta(weeks=3)


def resume_stream(job, books, *args):
    books = reopen_books(books)
    job(books, *args).awaitTermination()
    return books


def crash_after_commit(job, books, *args):
    """Run a stream that fails after committing a batch but before checkpointing it."""
    books = reopen_books(books)

    def commit_then_fail(*tables, **batches):
        Books.commit(books, *tables, **batches)
        raise OSError("stopped")

    books.commit = commit_then_fail
    with pytest.raises(StreamingQueryException, match="stopped"):
        job(books, *args).awaitTermination()


def test_upsert_table_periodically_compacts_superseded_rows(spark, make_books):
    books = make_books()
    table = StreamingUpsertTable("store_day_totals", ["store"], compact_every=3)
    empty_df = books[table.name].drop("batch_id")
    row_counts = []
    for batch_id in range(4):
        batch = spark.sql(f"SELECT 'a' store, {batch_id} line_count").unionByName(
            empty_df, True
        )
        books.commit(*table.change(books, batch, batch_id))
        row_counts.append(books[table.name].count())
    assert row_counts == [1, 2, 1, 2] and rows(table.read(books), "line_count") == [
        (3,)
    ]
