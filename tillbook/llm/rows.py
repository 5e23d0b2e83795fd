"""Row key helpers for computing narrow results separately and joining them back to documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, transform, xxhash64

# Ids may be null or duplicated, so the row key combines the id with a hash of the text.
ROW_KEY = ("doc_id", "text_hash")
# Maximum row count for broadcasting a table with a few narrow columns.
MAX_BROADCAST_ROWS = 1_000_000


def row_key_columns() -> list[Column]:
    """Return the `ROW_KEY` column expressions for a documents table."""
    return [col("doc_id"), xxhash64("text").alias("text_hash")]


def join_on_row_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `docs` with `results`, which must have at most one row per `ROW_KEY`.

    Non-key columns of `results` overwrite columns of the same name in `docs`. The join key is
    computed before the join, so texts are shuffled only if they are read downstream.
    """
    left_hash_col, right_id_col, right_hash_col = (
        unique_column_name(docs, name)
        for name in ("own_hash", "found_id", "found_hash")
    )
    result_cols = [name for name in results.columns if name not in ROW_KEY]
    left = docs.drop(*result_cols).withColumn(left_hash_col, xxhash64("text"))
    right = results.withColumnsRenamed(
        {"doc_id": right_id_col, "text_hash": right_hash_col}
    )
    join_condition = col("doc_id").eqNullSafe(col(right_id_col)) & (
        col(left_hash_col) == col(right_hash_col)
    )
    return left.join(right, join_condition, how).drop(
        left_hash_col, right_id_col, right_hash_col
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table with at most `MAX_BROADCAST_ROWS` rows.

    This avoids shuffling the texts on the other side of the join. Larger tables use a shuffle join.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Otherwise, Spark re-evaluates it for every element in a higher-order function that references it.
    """
    return transform(array(value), lambda x: func(x))[0]
