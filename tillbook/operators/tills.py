"""Store map lookups for the account, branch and warehouses assigned to each till."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    collect_set,
    count,
    element_at,
    posexplode,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from tillbook.functions.dates import sale_date
from tillbook.functions.text import as_column, has_text, integer_or_zero, trimmed
from tillbook.operators.keyed import lookup_join

TILL_KEY = ["drawer", "store_no", "duty_type"]


def till_join_key(
    duty_type: Column | str, store_no: Column | str | None = None
) -> dict[str, Column]:
    """Return a line's store map join key. `store_no` defaults to the line's own store number."""
    store_no_col = integer_or_zero("store") if store_no is None else as_column(store_no)
    return {
        "drawer": upper("drawer"),
        "store_no": store_no_col,
        "duty_type": upper(duty_type),
    }


def resolve_store_map(store_map: DataFrame) -> DataFrame:
    """Deduplicate to one account and branch per till key, from the row with the lowest warehouse.

    The map has one row per warehouse, so joining it directly would fan out lines and inflate totals.
    """
    account = struct("card_code", "company_id")
    return (
        _with_normalized_key(store_map)
        .groupBy(*TILL_KEY)
        .agg(
            F.min(struct("warehouse", "card_code", "company_id")).alias("first"),
            (count("*") - 1).alias("ignored_rows"),
            (F.min(account) != F.max(account)).alias("conflicting"),
        )
        .select(
            *TILL_KEY,
            "first.card_code",
            "first.company_id",
            integer_or_zero("first.company_id").alias("branch_id"),
            "ignored_rows",
            "conflicting",
        )
    )


def get_till_accounts(store_map: DataFrame, *columns: str) -> DataFrame:
    """Select the till key and `columns` from the resolved store map, for use as a lookup table."""
    resolved = store_map if _is_summary(store_map) else resolve_store_map(store_map)
    return resolved.select(*TILL_KEY, *columns)


def summarize_store_map(store_map: DataFrame) -> DataFrame:
    """Return each till's account and warehouses, usable in place of the store map in lookups."""
    return resolve_store_map(store_map).join(warehouse_lists(store_map), TILL_KEY)


def warehouse_lists(store_map: DataFrame) -> DataFrame:
    """Return a `warehouses` array per till key, in priority order.

    Codes are trimmed and deduplicated case-insensitively. Priority is the sort order of the raw
    codes, before trimming.
    """
    if _is_summary(store_map):
        return store_map.select(*TILL_KEY, "warehouses")
    trimmed_codes = transform(sort_array(collect_set("warehouse")), trimmed)
    deduplicated_codes = transform(
        array_distinct("codes"),
        lambda code: element_at("spellings", array_position("codes", code).cast("int")),
    )
    return (
        _with_normalized_key(store_map)
        .groupBy(*TILL_KEY)
        .agg(trimmed_codes.alias("spellings"))
        .withColumn("codes", transform("spellings", lambda code: upper(code)))
        .select(*TILL_KEY, deduplicated_codes.alias("warehouses"))
    )


def get_warehouse_priorities(store_map: DataFrame) -> DataFrame:
    """Explode the warehouse lists into rows with a 1-based priority."""
    return (
        warehouse_lists(store_map)
        .select(*TILL_KEY, posexplode("warehouses").alias("priority", "warehouse"))
        .withColumn("priority", col("priority") + 1)
    )


def candidate_warehouses() -> Column:
    """Return the line's assigned warehouse as an array, or else its joined `warehouses` list."""
    assigned = array(trimmed("warehouse"))
    return when(has_text("warehouse"), assigned).otherwise(col("warehouses"))


def with_day_key(
    ledger: DataFrame, store_map: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add branch_id and the day key that each line is invoiced under.

    A line with no transaction type or store map match has no day key, and is dropped unless `how`
    is "left".
    """
    accounts = get_till_accounts(store_map, "card_code", "branch_id")
    return lookup_join(ledger, accounts, till_join_key("trans_type"), how).withColumns(
        {"business_date": sale_date(), "trans_type": upper("trans_type")}
    )


def _is_summary(store_map: DataFrame) -> bool:
    return "warehouses" in store_map.columns


def _with_normalized_key(store_map: DataFrame) -> DataFrame:
    return store_map.withColumns(till_join_key("duty_type", "store_no"))
