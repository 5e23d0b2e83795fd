"""Data quality checks for POS data: invalid totals, key collisions and sequence gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    bool_or,
    col,
    collect_set,
    concat_ws,
    isnotnull,
    isnull,
    sort_array,
    struct,
    upper,
)

from tillbook.functions import pos
from tillbook.functions.dates import sale_date
from tillbook.functions.money import TOLERANCE, line_tax, total
from tillbook.functions.text import first_matching_label, normalize_code, has_text
from tillbook.operators.keyed import lookup_join
from tillbook.operators.ordered import with_preceding_max


def validate_totals(pos_lines: DataFrame) -> DataFrame:
    """Return uploads whose ticket totals (the source of sales tax) do not match their lines."""
    lines = pos_lines.filter(pos.is_sale() | pos.is_refund()).select(
        *pos.POS_LINE_ID, "amount", "amount_ex_tax", "net_amount", "grand_amount"
    )
    net_total = F.max("net_amount")
    grand_total = F.max("grand_amount")
    failure_reason = first_matching_label(
        (bool_or(isnull("net_amount") | isnull("grand_amount")), "missing_total"),
        (
            (F.min("net_amount") != net_total) | (F.min("grand_amount") != grand_total),
            "varying_total",
        ),
        (F.abs(net_total - total("amount")) > TOLERANCE, "net_mismatch"),
        (
            F.abs(grand_total - net_total - total(line_tax())) > TOLERANCE,
            "tax_mismatch",
        ),
    )
    return (
        lines.distinct()
        .groupBy("transaction_id")
        .agg(
            failure_reason.alias("problem"),
            total("amount").alias("line_total"),
            total(line_tax()).alias("line_tax"),
            net_total.alias("net_amount"),
            grand_total.alias("grand_amount"),
        )
        .filter(isnotnull("problem"))
    )


def find_key_collisions(pos_lines: DataFrame) -> DataFrame:
    """Return keys shared by multiple tickets because the key has no separators or omits the store."""
    ticket_cols = ["store", "drawer", "seq"]
    key_exprs = {
        "txn_key": upper(pos.pos_key()),
        "backfill_key": concat_ws("|", "drawer", "seq"),
        "tender_key": concat_ws("|", "drawer", "day", "seq"),
    }
    ticket_keys = (
        pos_lines.filter(has_text("store"))
        .select(
            "store", upper("drawer").alias("drawer"), "seq", sale_date().alias("day")
        )
        .distinct()
        .withColumns(key_exprs)
        .unpivot(ticket_cols, list(key_exprs), "key_kind", "key_value")
    )
    key_cols = ["key_kind", "key_value"]
    ticket_id = struct(*ticket_cols)
    collisions = (
        ticket_keys.groupBy(*key_cols)
        .agg((F.min(ticket_id) != F.max(ticket_id)).alias("shared"))
        .filter("shared")
    )
    return (
        lookup_join(ticket_keys, collisions, key_cols, "inner")
        .groupBy(*key_cols)
        .agg(collect_set(ticket_id).alias("sharing"))
        .select(
            "key_kind",
            "key_value",
            array_size("sharing").cast("bigint").alias("tickets"),
            array_join(sort_array(array_distinct("sharing.store")), ",").alias(
                "stores"
            ),
        )
    )


def sequence_gaps(pos_lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each till's ranges of sequence numbers missing from both the POS and the ledger."""
    till_key = ["store", "drawer"]
    observed_seqs = (
        pos_lines.select(*till_key, "seq")
        .union(ledger.select(*till_key, "seq"))
        .filter(has_text("store"))
        .withColumn("drawer", normalize_code("drawer"))
        .distinct()
    )
    previous_seq = col("previous")
    return (
        with_preceding_max(observed_seqs, till_key, ["seq"], "seq", "previous")
        .select(
            *till_key,
            (previous_seq + 1).alias("gap_start"),
            (col("seq") - 1).alias("gap_end"),
            (col("seq") - 1 - previous_seq).alias("missing"),
        )
        .filter(col("missing") > 0)
    )
