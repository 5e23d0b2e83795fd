"""Select the POS lines to load into the sales ledger."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnull,
    lit,
    posexplode,
    shiftright,
    sort_array,
    struct,
    upper,
    when,
)

from tillbook.functions import pos
from tillbook.functions.ledger import LINE_KEY
from tillbook.functions.pos import POS_LINE_ID
from tillbook.functions.text import first_matching_label
from tillbook.operators import tills
from tillbook.operators.keyed import (
    anti_join,
    first_row_per_key,
    with_match_flag,
    lookup_join,
)
from tillbook.operators.sieve import split_by_bloom_filter
from tillbook.settings import Settings
from tillbook.sources import schemas

# Deduplication order for batch loads: the first upload of each ticket line is kept.
SALE_ORDER = ["sold_at", *POS_LINE_ID]
# Sort order used to select POS lines when the batch size is limited.
BATCH_ORDER = ["sold_at", "transaction_id", "line_no", "item_line_id"]

# Ledger defaults for lines that do not reference an original purchase.
NO_RETURN_TICKET = "-1"
NO_RETURN_DRAWER = "0"


def filter_eligible_lines(pos_lines: DataFrame, settings: Settings) -> DataFrame:
    """Keep sales and returns from the expected view that have their required codes populated."""
    return pos_lines.filter(reduce(and_, pos.eligibility_checks(settings).values()))


def load_key_columns() -> dict[str, Column]:
    """Return the join key expressions that match a POS line against `get_loaded_keys`."""
    return {"txn_key": upper(pos.pos_key()), "line_no": col("line_no")}


def get_loaded_keys(ledger: DataFrame) -> DataFrame:
    """Return the ledger's line keys, uppercased for case-insensitive matching."""
    return ledger.select(upper("txn_key").alias("txn_key"), "line_no")


def get_unloaded_lines(
    pos_lines: DataFrame, ledger: DataFrame, settings: Settings
) -> DataFrame:
    """Return eligible lines whose key is not in the ledger. Edits to loaded lines are ignored."""
    return anti_join(
        filter_eligible_lines(pos_lines, settings),
        get_loaded_keys(ledger),
        load_key_columns(),
    )


def assign_dispositions(
    pos_lines: DataFrame,
    loaded_keys: DataFrame,
    store_map: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Assign a `disposition` to eligible POS lines, treating `loaded_keys` matches as duplicates.

    The result has one row per new ledger key (its first line), one per rejected line, and a single
    row for all duplicates. `total` is the number of distinct lines that each row represents.

    Most historical lines are already loaded, so this reads only the columns needed to classify
    them and keeps only the ids of duplicates, for counting. `join_pos_details` adds the rest.
    """
    detail_cols = ["sold_at", *LINE_KEY, "company_id"]
    candidates = _prepare_candidates(pos_lines, store_map, settings).select(
        *POS_LINE_ID, *detail_cols, "disposition"
    )
    disposition = when(col("loaded"), "duplicate").otherwise(col("disposition"))
    is_rejected = ~col("disposition").isin("new", "duplicate")
    dispositions = (
        _flag_loaded(candidates, loaded_keys)
        .withColumns(
            {name: when(disposition == "new", col(name)) for name in detail_cols}
        )
        .select(*POS_LINE_ID, *detail_cols, disposition.alias("disposition"))
        .distinct()
        .groupBy(
            "disposition", *LINE_KEY, *(when(is_rejected, col(n)) for n in POS_LINE_ID)
        )
        .agg(
            F.min(struct(*SALE_ORDER, "company_id")).alias("first"),
            count("*").alias("total"),
        )
        .select("disposition", "total", *LINE_KEY, "first.*")
    )
    return (
        dispositions
        if settings.batch_size is None
        else _limit_new_lines(dispositions, settings.batch_size)
    )


def join_pos_details(dispositions: DataFrame, pos_lines: DataFrame) -> DataFrame:
    """Return the full POS row for each line in `dispositions`, with its company_id and disposition.

    `dispositions` must be materialized output of `assign_dispositions`. A Bloom filter limits the
    POS rows to the matching uploads, which are shuffled only once.
    """
    target_lines = dispositions.select(*POS_LINE_ID, "company_id", "disposition")
    uploads = split_by_bloom_filter(
        pos_lines, target_lines, ["transaction_id"]
    ).may_match
    line_dispositions = first_row_per_key(target_lines, POS_LINE_ID, ["disposition"])
    return first_row_per_key(uploads, POS_LINE_ID, ["line_no"]).join(
        line_dispositions, POS_LINE_ID
    )


def deduplicate_stream_batch(
    batch_df: DataFrame,
    loaded_keys: DataFrame,
    store_map: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return a micro-batch's new lines not in `loaded_keys`, keeping the first arrival per key."""
    candidates = _prepare_candidates(batch_df, store_map, settings).filter(
        col("disposition") == "new"
    )
    return first_row_per_key(
        anti_join(candidates, loaded_keys, LINE_KEY), LINE_KEY, POS_LINE_ID
    )


def to_ledger_lines(new_lines: DataFrame) -> DataFrame:
    """Convert POS lines that already have a company_id and ledger_id to the ledger schema."""

    def refund_value_or_default(column: str, default: str) -> Column:
        return coalesce(when(pos.is_refund(), col(column)), lit(default))

    lines = new_lines.withColumns(
        {
            "txn_key": pos.pos_key(),
            "void_flag": lit(0),
            "is_return": pos.is_refund(),
            "return_ticket": refund_value_or_default("return_ticket", NO_RETURN_TICKET),
            "return_drawer": refund_value_or_default("return_drawer", NO_RETURN_DRAWER),
            "ticket_no": pos.ticket_number(),
            "duty_type": pos.item_duty(),
            "sales_tax": pos.ticket_tax(),
            "doc_num": lit(None),
            "doc_entry": lit(None),
            "warehouse": lit(None),
        }
    )
    return schemas.conform_to_schema(lines, "sales_ledger")


def count_dispositions(dispositions: DataFrame) -> DataFrame:
    """Return (outcome, total) rows that sum to the distinct eligible line count per disposition."""
    duplicate_count_sql = "IF(disposition IN ('new', 'postponed'), total - 1, 0)"
    return dispositions.selectExpr(
        f"stack(2, disposition, total - {duplicate_count_sql}, 'duplicate', {duplicate_count_sql}) AS (outcome, total)"
    )


def classify_lines(
    pos_lines: DataFrame, ledger: DataFrame, store_map: DataFrame, settings: Settings
) -> DataFrame:
    """Return each distinct POS line with its copy count and `new` or its first skip reason."""
    flagged = with_match_flag(
        _with_company_id(pos_lines, store_map),
        get_loaded_keys(ledger),
        load_key_columns(),
        "loaded",
    )
    reason = first_matching_label(
        *(
            (~passed, failure)
            for failure, passed in pos.eligibility_checks(settings).items()
        ),
        (col("loaded"), "duplicate"),
        *_rejection_rules(settings),
    )
    lines = (
        flagged.withColumns({**load_key_columns(), "reason": reason})
        .groupBy(*SALE_ORDER, "txn_key", "line_no", "reason")
        .agg(count("*").alias("copies"))
    )
    sort_key = struct(*SALE_ORDER)
    first_uploads = (
        lines.filter(isnull("reason"))
        .groupBy("txn_key", "line_no")
        .agg(F.min(sort_key).alias("winner"), count("*").alias("uploads"))
        .filter(col("uploads") > 1)
    )
    dedup_label = first_matching_label(
        (sort_key != col("winner"), "repeat"), otherwise="new"
    )
    return lookup_join(lines, first_uploads, ["txn_key", "line_no"]).select(
        *POS_LINE_ID, "copies", coalesce("reason", dedup_label).alias("disposition")
    )


def get_oldest_batch(
    pos_lines: DataFrame, batch_size: int, settings: Settings
) -> DataFrame:
    """Return the `batch_size` oldest eligible rows, numbered from 1, using a per-task top-N."""
    row = struct(*BATCH_ORDER, "store", "sku", "amount")
    return (
        filter_eligible_lines(pos_lines, settings)
        .orderBy(*BATCH_ORDER)
        .limit(batch_size)
        .agg(sort_array(collect_list(row)).alias("batch"))
        .select(posexplode("batch").alias("index", "row"))
        .select((col("index") + 1).alias("position"), "row.*")
        .select(
            "position", *POS_LINE_ID, "line_no", "sold_at", "store", "sku", "amount"
        )
    )


def _prepare_candidates(
    pos_lines: DataFrame, store_map: DataFrame, settings: Settings
) -> DataFrame:
    """Return eligible lines with `load_key_columns` and their `disposition` if not yet loaded."""
    new_cols = {
        **load_key_columns(),
        "disposition": first_matching_label(
            *_rejection_rules(settings), otherwise="new"
        ),
    }
    return _with_company_id(
        filter_eligible_lines(pos_lines, settings), store_map
    ).withColumns(new_cols)


def _flag_loaded(candidates: DataFrame, loaded_keys: DataFrame) -> DataFrame:
    """Add a `loaded` column that is true for lines whose key is in `loaded_keys`.

    Keys are joined as bitmap pages of 64 line numbers. A typical ticket needs one lookup row and
    its lines share a partition, while a very large ticket is still spread over many tasks.
    """
    page_key = {"txn_key": col("txn_key"), "page": shiftright("line_no", 6)}
    line_mask = expr("shiftleft(1L, line_no & 63)")
    bitmaps = (
        loaded_keys.withColumns(page_key)
        .groupBy(*page_key)
        .agg(bit_or(line_mask).alias("bits"))
    )
    is_loaded = col("bits").bitwiseAND(line_mask) != 0
    return (
        lookup_join(candidates, bitmaps, page_key)
        .withColumn("loaded", is_loaded)
        .drop("bits")
    )


def _with_company_id(lines: DataFrame, store_map: DataFrame) -> DataFrame:
    return lookup_join(
        lines,
        tills.get_till_accounts(store_map, "company_id"),
        tills.till_join_key("trans_type"),
    )


def _rejection_rules(settings: Settings) -> list[tuple[Column, str]]:
    return [
        (pos.violates_duty_rule(settings), "excluded"),
        (isnull("company_id"), "unmapped"),
    ]


def _limit_new_lines(dispositions: DataFrame, batch_size: int) -> DataFrame:
    """Postpone all new lines except the `batch_size` oldest and the rest of their transactions.

    Transactions are never split, because a partial one would be posted with the whole ticket's tax.
    """
    is_new = col("disposition") == "new"
    oldest_lines = dispositions.filter(is_new).orderBy(*BATCH_ORDER).limit(batch_size)
    postponed = when(is_new & ~col("in_batch"), "postponed")
    return (
        with_match_flag(dispositions, oldest_lines, ["txn_key"], "in_batch")
        .withColumn("disposition", coalesce(postponed, "disposition"))
        .drop("in_batch")
    )
