"""Warehouse allocation for pending lines and the resulting transaction-level outcomes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    nvl2,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    upper,
    when,
)

from tillbook.functions.dates import sale_date
from tillbook.functions.ledger import (
    FAILED_DOC_NUM,
    FEE_ONLY_DOC_NUM,
    FEE_ONLY_ENTRY,
    LINE_ORDER,
    document_kind,
    error_message,
    first_line,
    is_unposted,
    line_duty,
    line_type,
)
from tillbook.functions.money import null_to_zero
from tillbook.functions.pos import is_fee, is_goods, is_service
from tillbook.functions.text import (
    first_matching_label,
    has_text,
    integer_or_zero,
    null_to_empty,
    trimmed,
)
from tillbook.operators import tills
from tillbook.operators.keyed import anti_join, lookup_join
from tillbook.operators.sieve import sparse_lookup_join
from tillbook.settings import Settings
from tillbook.sources.scratch import materialize

OUTCOMES = ("ready", "fee_only", "header_unmapped", "item_unmapped", "no_stock")
# Rules under which the warehouse is selected automatically rather than by manual override.
AUTOMATIC_RULES = ("return", "service", "stock")


def get_pending_lines(ledger: DataFrame, errors: DataFrame) -> DataFrame:
    """Return the backfilled unposted lines of transactions that have no quarantined lines."""
    return anti_join(ledger.filter(is_unposted()), errors, ["txn_key"]).withColumns(
        backfilled_columns()
    )


def backfilled_columns() -> dict[str, Column]:
    """Return the expressions posting uses to fill values that legacy ledger lines may lack."""
    return {
        "trans_type": line_type(),
        "duty_type": line_duty(),
        "sales_tax": null_to_zero("sales_tax"),
        "tax_code": null_to_empty("tax_code"),
        "ticket_no": null_to_empty("ticket_no"),
    }


def build_transaction_headers(pending: DataFrame, store_map: DataFrame) -> DataFrame:
    """Build one header row per transaction.

    The document kind, till, date and tax come from the first line, even if it is a fee.
    """
    header = struct(
        "sold_at",
        "is_return",
        "store",
        "drawer",
        "trans_type",
        "ticket_no",
        "sales_tax",
    )
    headers = (
        pending.groupBy("txn_key")
        .agg(
            min_by(header, struct("sold_at", "line_no", "ledger_id")).alias("header"),
            count("*").alias("line_count"),
            (F.min("is_return") != F.max("is_return")).alias("is_mixed"),
        )
        .select("txn_key", "header.*", "line_count", "is_mixed")
        .withColumns({"doc_kind": document_kind(), "business_date": sale_date()})
    )
    till_accounts = tills.get_till_accounts(store_map, "card_code", "branch_id")
    return lookup_join(headers, till_accounts, tills.till_join_key("trans_type"))


def with_available_stock(
    df: DataFrame, stock: DataFrame, warehouse_col: str
) -> DataFrame:
    """Add the `available` quantity for each row's SKU and warehouse, defaulting to 0."""
    join_key = {"sku": col("sku"), "warehouse": upper(warehouse_col)}
    joined = lookup_join(df, stock.select("sku", "warehouse", "available"), join_key)
    return joined.withColumn("available", null_to_zero("available"))


def with_first_fit_warehouse(
    lines: DataFrame, stock: DataFrame, options: Column, qty_col: str
) -> DataFrame:
    """Add `fit`, the first warehouse in `options` with enough stock, and its `available` quantity.

    A line is never split across warehouses. Each window partition holds only one line's options.
    """
    candidates = lines.select(
        "*", posexplode_outer(options).alias("priority", "option")
    )
    preference_window = Window.partitionBy("ledger_id").orderBy(
        isnull("fit"), "priority"
    )
    return (
        with_available_stock(candidates, stock, "option")
        .withColumn("fit", when(col("available") >= col(qty_col), col("option")))
        .filter(isnotnull("fit") | (null_to_zero("priority") == 0))
        .withColumn("preference", row_number().over(preference_window))
        .filter(col("preference") == 1)
        .drop("priority", "option", "preference")
    )


def assign_rules(
    pending: DataFrame, store_map: DataFrame, settings: Settings
) -> DataFrame:
    """Add header columns, the allocation `rule` and candidate warehouses (`options`) to each line.

    This step does not depend on stock levels. The rule is null for lines that need no warehouse:
    fees, and all lines of a transaction with no mapped account.
    """
    headers = build_transaction_headers(pending, store_map).select(
        "txn_key",
        "doc_kind",
        "business_date",
        "card_code",
        "branch_id",
        integer_or_zero("store").alias("store_no"),
        *(
            col(name).alias(f"header_{name}")
            for name in ("sold_at", "drawer", "trans_type", "ticket_no", "sales_tax")
        ),
    )
    lines = lookup_join(
        lookup_join(pending, headers, ["txn_key"]),
        tills.warehouse_lists(store_map),
        tills.till_join_key("duty_type", "store_no"),
    )
    rule = first_matching_label(
        (has_text("warehouse"), "override"),
        (isnull("warehouses"), "unmapped"),
        (col("doc_kind") == "return", "return"),
        (is_service(settings), "service"),
        otherwise="stock",
    )
    options = (
        when(col("rule") == "override", array(trimmed("warehouse")))
        .when(col("rule") == "stock", col("warehouses"))
        .when(isnotnull("rule"), F.slice("warehouses", 1, 1))
    )
    return (
        lines.withColumn("rule", when(isnotnull("card_code") & ~is_fee(settings), rule))
        .withColumn("options", options)
        .drop("warehouses")
    )


def allocate_warehouses(
    pending: DataFrame, store_map: DataFrame, stock: DataFrame, settings: Settings
) -> DataFrame:
    """Return every pending line with its header columns, `rule` and `chosen` warehouse.

    All lines are checked against the same stock snapshot, which is never decremented. The rule
    changes from stock to no_stock if no candidate warehouse has enough.
    """
    lines = assign_rules(pending, store_map, settings)
    stock_options = when(col("rule") == "stock", col("options"))
    return _choose_warehouse(
        with_first_fit_warehouse(lines, stock, stock_options, "qty")
    )


def find_fallback_warehouses(
    lines_with_rules: DataFrame, stock: DataFrame
) -> DataFrame:
    """Return the ledger_id and `fit` of stock-rule lines that their first option cannot fulfil.

    `fit` is null if no option has enough stock.
    """
    stock_lines = lines_with_rules.filter(col("rule") == "stock").select(
        "ledger_id", "sku", "qty", "options"
    )
    stock_lines = stock_lines.withColumn("first", get("options", 0))
    lines_with_fit = with_first_fit_warehouse(stock_lines, stock, col("options"), "qty")
    return lines_with_fit.filter("NOT fit <=> first").select("ledger_id", "fit")


def apply_fallback_warehouses(
    lines_with_rules: DataFrame, fallbacks: DataFrame
) -> DataFrame:
    """Produce the same result as `allocate_warehouses` from precomputed `fallbacks`.

    Computing them separately avoids shuffling wide rows: lines in the materialized
    `lines_with_rules` that are absent from `fallbacks` get their first option without a shuffle.
    """
    lines = sparse_lookup_join(
        lines_with_rules,
        materialize(fallbacks).withColumn("listed", lit(True)),
        ["ledger_id"],
    )
    fit = nvl2("listed", "fit", get("options", 0))
    return _choose_warehouse(lines.withColumn("fit", fit).drop("listed"))


def chosen_warehouses() -> Column:
    """Aggregate a transaction's chosen warehouses into a comma-separated string in line order."""
    lines = collect_list(struct("sold_at", "line_no", "ledger_id", "chosen"))
    return array_join(sort_array(lines)["chosen"], ",")


def compute_transaction_outcomes(
    allocated: DataFrame, *header_cols: str, **aggregates: Column
) -> DataFrame:
    """Return each transaction's all-or-nothing `outcome`, `header_cols` and `aggregates`."""
    outcome = first_matching_label(
        (count("card_code") == 0, "header_unmapped"),
        (count("rule") == 0, "fee_only"),
        (bool_or(col("rule") == "unmapped"), "item_unmapped"),
        (bool_or(col("rule") == "no_stock"), "no_stock"),
        otherwise="ready",
    )
    return allocated.groupBy("txn_key", *header_cols).agg(
        outcome.alias("outcome"),
        *(value.alias(name) for name, value in aggregates.items()),
    )


def ready_lines(allocated: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the lines of transactions whose `outcome` is ready."""
    return lookup_join(
        allocated, outcomes.filter(col("outcome") != "ready"), ["txn_key"], "left_anti"
    )


def first_unmapped_line() -> Column:
    """Aggregate a transaction to the sort key and error `text` of its first unmapped line."""
    message = _missing_mapping_message("drawer", "duty_type").alias("text")
    return first_line(message, where=col("rule") == "unmapped")


def with_line_outcomes(
    allocated: DataFrame, outcomes: DataFrame, settings: Settings
) -> DataFrame:
    """Add line-level results from each transaction's `outcome` and first unmapped line (`gap`).

    `saved_warehouse` is an automatic allocation to reuse on retry, set only for lines before the
    first unmapped one. `mark` is the sentinel doc_num for a line that can't be posted. A missing
    mapping fails the whole transaction, while insufficient stock fails only the affected lines.
    Failed goods lines are `quarantined` with a `message`; fees and services are not, so that they
    never block an invoice.
    """
    not_ready = outcomes.filter(col("outcome") != "ready").select(
        "txn_key", "outcome", "gap"
    )
    outcome = col("outcome")
    is_before_unmapped = isnull("gap") | (
        struct(*LINE_ORDER) < col("gap").dropFields("text")
    )
    is_unmapped = outcome.isin("header_unmapped", "item_unmapped")
    is_out_of_stock = col("rule") == "no_stock"
    is_failed = coalesce(is_unmapped | is_out_of_stock, lit(False))
    unmapped_message = coalesce(
        "gap.text", _missing_mapping_message("header_drawer", "header_trans_type")
    )
    no_stock_message = format_string(
        "Not enough in any of: %s", array_join("options", ", ")
    )
    return sparse_lookup_join(allocated, not_ready, ["txn_key"]).withColumns(
        {
            "saved_warehouse": when(
                col("rule").isin(*AUTOMATIC_RULES) & is_before_unmapped, col("chosen")
            ),
            "mark": when(is_failed, FAILED_DOC_NUM)
            .when(outcome == "fee_only", FEE_ONLY_DOC_NUM)
            .cast("bigint"),
            "entry_mark": when(outcome == "fee_only", FEE_ONLY_ENTRY).cast("bigint"),
            "error_class": first_matching_label(
                (is_unmapped, "unmapped"), (is_out_of_stock, "no_stock")
            ),
            "quarantined": is_failed & is_goods(settings),
            "message": when(
                is_unmapped, error_message("unmapped", unmapped_message)
            ).when(is_out_of_stock, error_message("no_stock", no_stock_message)),
        }
    )


def _choose_warehouse(lines: DataFrame) -> DataFrame:
    is_stock_rule = col("rule") == "stock"
    return lines.withColumns(
        {
            "chosen": when(is_stock_rule, col("fit")).otherwise(get("options", 0)),
            "rule": when(is_stock_rule & isnull("fit"), "no_stock").otherwise(
                col("rule")
            ),
        }
    ).drop("fit")


def _missing_mapping_message(drawer_col: str, duty_col: str) -> Column:
    return format_string(
        "The store map lacks drawer %s, store %d, duty %s",
        drawer_col,
        "store_no",
        duty_col,
    )
