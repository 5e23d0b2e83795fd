"""Backfill and repair ledger columns and keys from POS and ERP data.

Each repair returns one row per ledger line examined: the ledger_id, the resulting value and a
status. The POS join key excludes the store, so a line can match rows from two stores; if their
values conflict, the line is left unchanged and marked `ambiguous`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    rtrim,
    upper,
    when,
)

from tillbook.functions import pos
from tillbook.functions.ledger import document_kind, is_posted, line_type
from tillbook.functions.money import AMOUNT_TYPE
from tillbook.functions.text import first_matching_label, normalize_code, null_to_empty
from tillbook.operators.keyed import anti_join, with_match_flag, lookup_join, semi_join


def build_doc_entry_index(erp_documents: DataFrame) -> DataFrame:
    """Map each (doc_kind, doc_num) to its doc_entry, taking the lowest if a number was reused."""
    return erp_documents.groupBy("doc_kind", "doc_num").agg(
        F.min("doc_entry").alias("doc_entry")
    )


def prefilter_pos_lines(ledger: DataFrame, pos_lines: DataFrame) -> DataFrame:
    """Select the POS rows and columns needed to repair `ledger`, when it is much smaller."""
    join_key = {"drawer": normalize_code("drawer"), "seq": col("seq")}
    return semi_join(pos_lines, ledger.withColumns(join_key), join_key).select(
        "site",
        "drawer",
        "seq",
        "ticket",
        "line_no",
        "item_duty",
        "grand_amount",
        "net_amount",
    )


def backfill_doc_entry(ledger: DataFrame, erp_documents: DataFrame) -> DataFrame:
    """Backfill doc_entry on all lines of each document that has a posted line missing it."""
    doc_entries = (
        ledger.filter(is_posted() & isnull("doc_entry"))
        .groupBy("doc_num")
        .agg(document_kind(bool_or("is_return")).alias("doc_kind"))
        .join(build_doc_entry_index(erp_documents), ["doc_kind", "doc_num"], "left")
        .withColumnRenamed("doc_entry", "found")
    )
    return lookup_join(ledger, doc_entries, ["doc_num"], "inner").select(
        "ledger_id",
        "doc_num",
        "doc_kind",
        coalesce("found", "doc_entry").alias("doc_entry"),
        first_matching_label((isnull("found"), "not_found"), otherwise="updated").alias(
            "status"
        ),
    )


def backfill_ticket_no(ledger: DataFrame, pos_lines: DataFrame) -> DataFrame:
    """Backfill null and empty ticket numbers from POS rows with the same drawer and seq."""
    ticket_no = pos.ticket_number()
    tickets = pos_lines.groupBy(upper("drawer").alias("drawer"), "seq").agg(
        F.min(ticket_no).alias("found"), _all_equal(upper(ticket_no)).alias("agreed")
    )
    missing = ledger.filter(null_to_empty("ticket_no") == "")
    return lookup_join(
        missing, tickets, {"drawer": normalize_code("drawer"), "seq": col("seq")}
    ).select(
        "ledger_id",
        _matched_value_or(col("ticket_no")).alias("ticket_no"),
        _match_status(lit("filled"), unmatched="no_match"),
    )


def backfill_duty_type(ledger: DataFrame, pos_lines: DataFrame) -> DataFrame:
    """Backfill null duty types from the POS, or from the transaction type if no line matches."""
    return _with_pos_duty(ledger.filter(isnull("duty_type")), pos_lines).select(
        "ledger_id",
        _matched_value_or(when(isnull("agreed"), line_type())).alias("duty_type"),
        _match_status(lit("matched"), unmatched="fallback"),
    )


def repair_duty_type(ledger: DataFrame, pos_lines: DataFrame) -> DataFrame:
    """Overwrite duty_type wherever the POS has an unambiguous match."""
    is_unchanged = col("found") == col("duty_type")
    return _with_pos_duty(ledger, pos_lines).select(
        "ledger_id",
        col("duty_type").alias("old_duty_type"),
        _matched_value_or(col("duty_type")).alias("duty_type"),
        _match_status(
            first_matching_label((is_unchanged, "confirmed"), otherwise="corrected"),
            unmatched="no_match",
        ),
    )


def backfill_sales_tax(ledger: DataFrame, pos_lines: DataFrame) -> DataFrame:
    """Backfill null sales tax from the POS ticket totals, or with 0 if no ticket matches."""
    join_key = _ticket_join_key()
    taxes = (
        pos_lines.withColumns(join_key)
        .groupBy(*join_key)
        .agg(
            F.min(pos.ticket_tax()).alias("found"),
            _all_equal(pos.ticket_tax()).alias("agreed"),
        )
    )
    return lookup_join(ledger.filter(isnull("sales_tax")), taxes, join_key).select(
        "ledger_id",
        _matched_value_or(when(isnull("agreed"), 0))
        .cast(AMOUNT_TYPE)
        .alias("sales_tax"),
        _match_status(lit("matched"), unmatched="fallback"),
    )


def compute_key_changes(ledger: DataFrame) -> DataFrame:
    """Count ledger lines per pair of stored txn_key (old_key) and recomputed key (new_key)."""
    return ledger.groupBy(
        col("txn_key").alias("old_key"), pos.pos_key().alias("new_key")
    ).agg(count("*").alias("row_count"))


def find_rekey_conflicts(open_changes: DataFrame, outbox: DataFrame) -> DataFrame:
    """Return the txn_keys whose rekeying would merge or split a transaction with an open request.

    `open_changes` is the output of `compute_key_changes` for the unposted lines. After such a merge
    or split, the response could no longer be matched to exactly the lines that were sent.
    """

    def filter_duplicates_on(key: str) -> DataFrame:
        return semi_join(
            open_changes, open_changes.groupBy(key).count().filter("count > 1"), [key]
        )

    splits_and_merges = filter_duplicates_on("old_key").unionByName(
        filter_duplicates_on("new_key")
    )
    in_flight = semi_join(splits_and_merges, outbox, {"txn_key": col("old_key")})
    return (
        semi_join(splits_and_merges, in_flight, ["new_key"])
        .selectExpr("old_key AS txn_key")
        .distinct()
    )


def rekey_ledger(
    ledger: DataFrame, excluded_keys: DataFrame | None = None
) -> DataFrame:
    """Recompute txn_key from each line's store, drawer and seq, skipping `excluded_keys`."""
    if excluded_keys is None:
        return ledger.withColumn("txn_key", pos.pos_key())
    new_key = when(col("waits"), col("txn_key")).otherwise(pos.pos_key())
    flagged = with_match_flag(ledger, excluded_keys, ["txn_key"], "waits")
    return flagged.withColumn("txn_key", new_key).drop("waits")


def get_key_aliases(open_changes: DataFrame) -> DataFrame:
    """Return the (old_key, new_key) pairs whose old key is no longer in use after rekeying."""
    retired = anti_join(open_changes, open_changes, {"new_key": col("old_key")})
    return retired.select("old_key", "new_key")


def rekey_dependent_table(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Propagate ledger key changes to a dependent table. Orphaned rows keep their key."""
    joined = lookup_join(
        table, _build_key_mapping(changes), {"old_key": col("txn_key")}
    )
    return joined.withColumn("txn_key", coalesce("new_key", "txn_key")).drop("new_key")


def build_rekey_report(
    changes: DataFrame, dependents: Mapping[str, DataFrame]
) -> DataFrame:
    """Count rekeyed rows per table and key. `merged` flags new keys shared by several old keys."""
    changed = changes.filter(col("old_key") != col("new_key"))
    report = changed.withColumn("table_name", lit("sales_ledger"))
    for name, table in dependents.items():
        counts = table.groupBy(col("txn_key").alias("old_key")).agg(
            count("*").alias("row_count"), lit(name).alias("table_name")
        )
        report = report.unionByName(counts.join(_build_key_mapping(changes), "old_key"))
    merged_keys = (
        changes.groupBy("new_key")
        .agg((count("*") > 1).alias("merged"))
        .filter("merged")
    )
    return lookup_join(report, merged_keys, ["new_key"]).select(
        "table_name",
        "old_key",
        "new_key",
        "row_count",
        isnotnull("merged").alias("merged"),
    )


def sample_keys(ledger: DataFrame, size: int = 5) -> DataFrame:
    """Return the first `size` lines' keys and key components, to spot-check a rekeying."""
    key_components = ledger.select("ledger_id", "txn_key", "store", "drawer", "seq")
    return key_components.orderBy("ledger_id").limit(size)


def find_duplicate_lines(ledger: DataFrame) -> DataFrame:
    """Return duplicate sale lines, each with the action needed to remove it.

    The surviving line of each group is the oldest posted one, or the oldest if none is posted.
    """
    dedup_key = ["store", "drawer", "seq", "line_no"]
    lines = ledger.withColumn("drawer", normalize_code("drawer"))
    survivor_id = coalesce(
        F.min(when(is_posted(), col("ledger_id"))), F.min("ledger_id")
    )
    duplicate_groups = (
        lines.groupBy(*dedup_key)
        .agg(survivor_id.alias("keeper_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    action = first_matching_label((is_posted(), "reverse"), otherwise="delete")
    return (
        lookup_join(lines, duplicate_groups, dedup_key, "inner")
        .filter(col("ledger_id") != col("keeper_id"))
        .select("ledger_id", "txn_key", "amount", "keeper_id", action.alias("action"))
    )


def duty_distribution(ledger: DataFrame) -> DataFrame:
    """Count lines per duty type and transaction type.

    If the two never differ, duty_type may have been backfilled incorrectly.
    """
    return ledger.groupBy(
        upper("duty_type").alias("duty_type"), upper("trans_type").alias("trans_type")
    ).agg(count("*").alias("line_count"))


def _ticket_join_key() -> dict[str, Column]:
    """Return the migration join key. Like a SQL collation, it ignores case and trailing spaces."""
    return {"drawer": upper(rtrim("drawer")), "seq": col("seq")}


def _with_pos_duty(ledger: DataFrame, pos_lines: DataFrame) -> DataFrame:
    """Join the POS duty type onto each ledger line.

    Unlike ingestion, migrations treat only DUTYFREE as duty free; a bare DF maps to DP.
    """
    join_key = {**_ticket_join_key(), "line_no": col("line_no")}
    is_duty_free = upper(rtrim("item_duty")).eqNullSafe("DUTYFREE")
    duty_types = (
        pos_lines.withColumns(join_key)
        .groupBy(*join_key)
        .agg(
            first_matching_label((F.min(is_duty_free), "DF"), otherwise="DP").alias(
                "found"
            ),
            _all_equal(is_duty_free).alias("agreed"),
        )
    )
    return lookup_join(ledger, duty_types, join_key)


def _build_key_mapping(changes: DataFrame) -> DataFrame:
    """Map each old key to its lowest new key, dropping identity mappings."""
    mapping = changes.groupBy("old_key").agg(F.min("new_key").alias("new_key"))
    return mapping.filter(col("old_key") != col("new_key"))


def _all_equal(value: Column) -> Column:
    return F.min(value) == F.max(value)


def _matched_value_or(fallback: Column) -> Column:
    return when(col("agreed"), col("found")).otherwise(fallback)


def _match_status(matched: Column, unmatched: str) -> Column:
    is_unambiguous = col("agreed")
    return (
        when(is_unambiguous, matched)
        .when(~is_unambiguous, "ambiguous")
        .otherwise(unmatched)
        .alias("status")
    )
