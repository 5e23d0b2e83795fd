"""Skew-tolerant joins, deduplication and updates by key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    nvl2,
    spark_partition_id,
    struct,
)

from tillbook.sources.scratch import materialize

# Column names shared by both sides, or a mapping of lookup table columns to left-side expressions.
JoinKeys = Sequence[str] | Mapping[str, Column]

# New ids are generated in this many interleaved sequences, one per partition.
MAX_ID_PARTITIONS = 1 << 16
# `monotonically_increasing_id` stores the row number within a partition in its low 33 bits.
ROW_IN_TASK_MASK = (1 << 33) - 1


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: JoinKeys, how: str = "left"
) -> DataFrame:
    """Join the non-key columns of `lookup_df` onto `df`. Null keys never match.

    Adaptive query execution splits a skewed key only if the join shares its shuffles with no other
    operator, such as an adjacent aggregation on the same key. Null-safe equality hashes
    differently from grouping, so this join always gets its own shuffles, unless `lookup_df` is
    small enough to broadcast. Semi and anti joins exclude nulls with a condition that hashes
    differently from both, because they often directly precede a lookup on the same key.
    """
    left_keys = {key: key for key in keys}
    if isinstance(keys, Mapping):
        left_keys = {key: f"_probe_{key}" for key in keys}
        df = df.withColumns({left_keys[key]: value for key, value in keys.items()})
    right_keys = {key: f"_found_{key}" for key in keys}
    not_null_template = (
        "{0} = {1}" if how in ("left_semi", "left_anti") else "{1} IS NOT NULL"
    )
    match_template = "{0} <=> {1} AND " + not_null_template
    condition = " AND ".join(
        match_template.format(left_keys[key], right_keys[key]) for key in keys
    )
    joined = df.join(lookup_df.withColumnsRenamed(right_keys), expr(condition), how)
    return joined.drop(
        *right_keys.values(),
        *(left_key for key, left_key in left_keys.items() if left_key != key),
    )


def semi_join(df: DataFrame, lookup_df: DataFrame, keys: JoinKeys) -> DataFrame:
    """Return the rows of `df` whose key exists in `lookup_df`."""
    return lookup_join(df, lookup_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, lookup_df: DataFrame, keys: JoinKeys) -> DataFrame:
    """Return the rows of `df` whose key does not exist in `lookup_df`."""
    return lookup_join(df, lookup_df.select(*keys).distinct(), keys, "left_anti")


def with_match_flag(
    df: DataFrame, lookup_df: DataFrame, keys: JoinKeys, flag_col: str
) -> DataFrame:
    """Add the boolean column `flag_col`, which is true if the row's key exists in `lookup_df`."""
    lookup_keys = lookup_df.select(*keys).distinct().withColumn(flag_col, lit(True))
    return lookup_join(df, lookup_keys, keys).withColumn(flag_col, isnotnull(flag_col))


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by `order_by`. Each task deduplicates before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    first_row = min_by(struct(*value_cols), struct(*order_by)).alias("first")
    return df.groupBy(*keys).agg(first_row).select(*keys, "first.*")


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str] = ("ledger_id",)
) -> DataFrame:
    """Update `target` from `changes`, which must be unique per key. Nulls keep the old value."""
    aliases = {name: f"_new_{name}" for name in changes.columns if name not in keys}
    non_empty_changes = changes.dropna(
        how="all", subset=list(aliases)
    ).withColumnsRenamed(aliases)
    return (
        lookup_join(target, non_empty_changes, keys)
        .withColumns({name: coalesce(alias, name) for name, alias in aliases.items()})
        .drop(*aliases.values())
    )


def apply_changes_where(
    target: DataFrame,
    condition: Column,
    changes: DataFrame,
    keys: Sequence[str] = ("ledger_id",),
) -> DataFrame:
    """Apply `changes` to the rows matching `condition`, which must never evaluate to null.

    Other rows are not shuffled. The two subsets are also written to separate files, which lets
    later scans skip either one.
    """
    return target.filter(~condition).unionByName(
        apply_changes(target.filter(condition), changes, keys)
    )


def overwrite_where(
    target: DataFrame,
    condition: Column,
    updates: DataFrame,
    keys: Sequence[str] = ("ledger_id",),
) -> DataFrame:
    """Like `apply_changes_where`, but nulls in `updates` also overwrite existing values."""
    value_cols = [name for name in updates.columns if name not in keys]
    joined = lookup_join(
        target.filter(condition),
        updates.select(*keys, struct(*value_cols).alias("_new")),
        keys,
    )
    updated = joined.withColumns(
        {name: nvl2("_new", f"_new.{name}", name) for name in value_cols}
    )
    return target.filter(~condition).unionByName(updated.drop("_new"))


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert `updates`, which must be unique per key, replacing matching rows in `target`."""
    return target.join(updates, list(keys), "left_anti").unionByName(updates)


def get_max_id(df: DataFrame, id_col: str) -> DataFrame:
    """Return a single row with the maximum id, or 0 if `df` is empty."""
    return df.select(coalesce(F.max(id_col), lit(0)))


def with_new_ids(df: DataFrame, id_col: str, existing_df: DataFrame) -> DataFrame:
    """Assign each row an id greater than any in `existing_df`, and materialize the result."""
    return materialize(
        assign_ids_above(df, id_col, get_max_id(existing_df, id_col).scalar())
    )


def assign_ids_above(df: DataFrame, id_col: str, max_id: Column | int) -> DataFrame:
    """Assign each row an id greater than `max_id`. Ids are unique but not consecutive.

    Each partition uses its own id sequence, so no shuffle is needed. The assignment is
    nondeterministic, so the result must be computed only once.
    """
    row_in_task = monotonically_increasing_id().bitwiseAND(ROW_IN_TASK_MASK)
    new_id = row_in_task * MAX_ID_PARTITIONS + spark_partition_id() + max_id + 1
    return df.coalesce(MAX_ID_PARTITIONS).withColumn(id_col, new_id)
