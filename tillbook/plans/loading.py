"""Incrementally load POS lines missing from the ledger, at a cost proportional to the new data.

The first load screens all POS lines against the full ledger. The commit that stores its lines also
checkpoints the files read, the rejected lines and the ledger key index. Later loads screen only the
new files and the few carryover lines they affect, and look up only those keys. The resulting lines
and counters are identical to those of a full load.
"""

from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, upper, when

from tillbook.functions.dates import sale_date
from tillbook.functions.ledger import LINE_KEY
from tillbook.functions.pos import POS_LINE_ID
from tillbook.operators import ingest
from tillbook.operators.keyed import (
    anti_join,
    get_max_id,
    lookup_join,
    assign_ids_above,
)
from tillbook.operators.stems import txn_key_prefix, filter_by_key_prefix
from tillbook.plans import carrying
from tillbook.plans.runs import counters_from_totals, counter_increments
from tillbook.settings import Settings
from tillbook.sources import schemas
from tillbook.sources.arrivals import read_incremental
from tillbook.sources.books import Books, ChangeSet
from tillbook.sources.scratch import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
)

# Metadata keys for the max ledger id: current, before the first load, and indexed in ledger_keys.
MAX_ID_KEY = "sales_ledger.highest_id"
INHERITED_ID_KEY = "inherited_ledger_id"
INDEXED_ID_KEY = "indexed_ledger_id"
# Metadata keys for the last screening: its view type, max ledger id and cumulative line count.
SCREENED_VIEW_KEY = "screened_view"
SCREENED_ID_KEY = "screened_ledger_id"
SCREENED_LINE_COUNT_KEY = "screened_line_count"
# Any commit that changes or deletes ledger keys must write this metadata to force a full load.
RESET_LOAD_STATE = {INDEXED_ID_KEY: None, SCREENED_VIEW_KEY: None}


class LoadPlan(NamedTuple):
    """The materialized new ledger `lines` and the checkpoint (`memory`) to commit with them."""

    lines: DataFrame
    tallies: list[DataFrame]
    memory: ChangeSet


class _LoadCandidates(NamedTuple):
    """The POS `lines` to screen, their already `loaded` keys, and the unseen line ids (`unmet`).

    `line_count` is the number of distinct lines seen across all loads, or None for a full load.
    `rest` is None unless some carryover lines are skipped.
    """

    lines: DataFrame
    loaded: DataFrame
    unmet: DataFrame
    line_count: int | None = None
    rest: carrying.Rest | None = None


def plan_load(books: Books, settings: Settings) -> LoadPlan:
    """Find the new POS lines and assign them ledger ids, without committing anything."""
    is_incremental = books.note(SCREENED_VIEW_KEY) == settings.view_type
    rows, files = read_incremental(
        books, "pos_lines", books["screened_files"] if is_incremental else None
    )
    incoming = (
        schemas.create_empty_table(books.spark, "pos_lines") if rows is None else rows
    )
    incoming = ingest.filter_eligible_lines(incoming, settings)
    store_map = books["store_map"]
    get_rules = cache(lambda: carrying.refusal_rules(store_map, settings))
    if is_incremental:
        candidates = _get_incremental_candidates(books, incoming, get_rules())
    else:
        candidates = _LoadCandidates(
            incoming, ingest.get_loaded_keys(books.ledger()), incoming
        )

    not_duplicate = col("disposition") != "duplicate"
    is_new = col("disposition") == "new"
    transaction_id = col("transaction_id")
    (screened, metrics), max_id, rejection_rules = run_concurrently(
        books.spark,
        lambda: materialize_with_metrics(
            ingest.assign_dispositions(
                candidates.lines, candidates.loaded, store_map, settings
            ),
            first=F.min(when(not_duplicate, transaction_id)),
            last=F.max(when(not_duplicate, transaction_id)),
            lines=coalesce(F.sum("total"), lit(0)),
            **carrying.refusal_counts(),
        ),
        lambda: get_max_ledger_id(books),
        get_rules,
    )
    in_range = candidates.lines.filter(
        transaction_id.between(metrics["first"], metrics["last"])
    )
    enriched, new_max_id = assign_ledger_ids(
        ingest.join_pos_details(screened.filter(not_duplicate), in_range), max_id
    )
    lines = ingest.to_ledger_lines(enriched.filter(is_new))

    line_count = candidates.line_count if is_incremental else metrics["lines"]
    carryover_counts = candidates.rest.counts if candidates.rest else {}
    skipped_counts = {
        "duplicate": line_count - metrics["lines"] - sum(carryover_counts.values()),
        **carryover_counts,
    }
    counters = [
        counter_increments(
            "ingest", ingest.count_dispositions(screened), "outcome", "total"
        ),
        counters_from_totals(books.spark, "ingest", skipped_counts),
    ]
    seen_update = {"screened_lines": candidates.unmet}
    checkpoint = ChangeSet(
        replace={"screened_files": files},
        notes={
            SCREENED_VIEW_KEY: settings.view_type,
            SCREENED_ID_KEY: max_id,
            SCREENED_LINE_COUNT_KEY: line_count,
        },
    ).plus(
        ChangeSet(append=seen_update)
        if is_incremental
        else ChangeSet(replace=seen_update)
    )
    carryover = carrying.carrying_over(
        enriched.filter(~is_new), metrics, rejection_rules, candidates.rest
    )
    return LoadPlan(
        lines,
        counters,
        checkpoint.plus(carryover).plus(
            build_index_change(books, lines, max_id, new_max_id)
        ),
    )


def empty_load_plan(books: Books) -> LoadPlan:
    """Return a no-op plan for a run that loads no POS lines."""
    return LoadPlan(
        schemas.create_empty_table(books.spark, "sales_ledger"), [], ChangeSet()
    )


def get_max_ledger_id(books: Books) -> int:
    """Return the ledger id high-water mark, scanning unindexed lines only if it is not stored."""
    if books.note(MAX_ID_KEY) is not None:
        return books.note(MAX_ID_KEY)
    return max(
        books.note(INDEXED_ID_KEY) or 0,
        get_max_id(_get_unindexed_lines(books), "ledger_id").first()[0],
    )


def assign_ledger_ids(lines: DataFrame, max_id: int) -> tuple[DataFrame, int]:
    """Assign ledger ids above `max_id` and return the materialized lines and the new max id."""
    with_ids = assign_ids_above(lines, "ledger_id", max_id)
    materialized, metrics = materialize_with_metrics(
        with_ids, highest=F.max("ledger_id")
    )
    return materialized, metrics["highest"] or max_id


def find_keys_in_ledger(books: Books, keys: DataFrame) -> DataFrame:
    """Return the load keys that exist in the ledger, reading only the relevant part of it.

    `keys` should be small and materialized.
    """
    candidate_keys = _read_candidate_keys(books, keys).select(*LINE_KEY)
    return lookup_join(candidate_keys, keys.select(*LINE_KEY), LINE_KEY, "left_semi")


def get_transaction_lines(books: Books, transactions: DataFrame) -> DataFrame:
    """Return all ledger lines of the materialized txn_keys, pruning the archive to their dates."""
    txn_keys = transactions.select("txn_key")
    days = None
    if books.note(INDEXED_ID_KEY) is not None and books.folders("ledger_archive"):
        upper_keys = txn_keys.select(upper("txn_key").alias("txn_key"))
        matched = lookup_join(
            _read_candidate_keys(books, txn_keys), upper_keys, ["txn_key"], "left_semi"
        )
        days = [day for (day,) in matched.select("business_date").distinct().collect()]
    return lookup_join(books.ledger(days), txn_keys, ["txn_key"], "left_semi")


def build_index_change(
    books: Books, new_lines: DataFrame, max_id_before: int, max_id_after: int
) -> ChangeSet:
    """Build the key index update that must be committed together with `new_lines`."""
    keys = {
        "ledger_keys": _to_ledger_keys(
            _get_unindexed_lines(books).unionByName(new_lines)
        )
    }
    metadata = {MAX_ID_KEY: max_id_after, INDEXED_ID_KEY: max_id_after}
    if books.note(INHERITED_ID_KEY) is None:
        metadata[INHERITED_ID_KEY] = max_id_before
    is_full_build = books.note(INDEXED_ID_KEY) is None
    return (
        ChangeSet(replace=keys, notes=metadata)
        if is_full_build
        else ChangeSet(append=keys, notes=metadata)
    )


def _read_candidate_keys(books: Books, lookup_keys: DataFrame) -> DataFrame:
    """Return a superset of the ledger_keys rows for the txn_keys in `lookup_keys`."""
    unindexed_keys = _to_ledger_keys(_get_unindexed_lines(books))
    if books.note(INDEXED_ID_KEY) is None:
        return unindexed_keys
    return unindexed_keys.union(
        filter_by_key_prefix(
            books["ledger_keys"], lookup_keys.select(txn_key_prefix().alias("stem"))
        )
    )


def _to_ledger_keys(lines: DataFrame) -> DataFrame:
    key_columns = {
        "stem": txn_key_prefix(),
        "txn_key": upper("txn_key"),
        "business_date": sale_date(),
    }
    return schemas.conform_to_schema(lines.withColumns(key_columns), "ledger_keys")


def _get_unindexed_lines(books: Books) -> DataFrame:
    """Return the lines missing from ledger_keys: initially all, later any added outside a load."""
    max_indexed_id = books.note(INDEXED_ID_KEY)
    if max_indexed_id is None:
        return books.ledger()
    if books.note(MAX_ID_KEY) == max_indexed_id:
        return schemas.create_empty_table(books.spark, "sales_ledger")
    return books["sales_ledger"].filter(col("ledger_id") > max_indexed_id)


def _get_incremental_candidates(
    books: Books, incoming: DataFrame, rules: str | None
) -> _LoadCandidates:
    """Combine `incoming` with the carryover lines not re-sent whose disposition may change."""
    with_checksum = incoming.withColumn("checksum", carrying.line_checksum())
    keys, id_range = materialize_with_metrics(
        with_checksum.withColumns(ingest.load_key_columns()).select(
            *POS_LINE_ID, *LINE_KEY, "checksum"
        ),
        first=F.min("transaction_id"),
        last=F.max("transaction_id"),
    )
    in_range = col("transaction_id").between(id_range["first"], id_range["last"])
    seen_ids = lookup_join(
        books["screened_lines"].filter(in_range), keys, POS_LINE_ID, "left_semi"
    )
    unseen_ids = anti_join(keys.select(*POS_LINE_ID), seen_ids, POS_LINE_ID).distinct()
    (carryover, loaded_keys, carryover_split), (unseen_ids, metrics) = run_concurrently(
        books.spark,
        lambda: _select_carryover_lines(
            books, keys, carrying.may_rest(books, rules, keys, in_range)
        ),
        lambda: materialize_with_metrics(unseen_ids, lines=count("*")),
    )
    lines = incoming.union(
        lookup_join(carryover, keys, POS_LINE_ID, "left_anti").select(*incoming.columns)
    )
    return _LoadCandidates(
        lines,
        loaded_keys,
        unseen_ids,
        books.note(SCREENED_LINE_COUNT_KEY) + metrics["lines"],
        carryover_split,
    )


def _select_carryover_lines(
    books: Books, keys: DataFrame, can_skip_unaffected: bool
) -> tuple[DataFrame, DataFrame, carrying.Rest | None]:
    """Select the carryover lines to screen together with the incoming `keys`.

    Returns those lines, the already loaded keys of both sets, and the split between re-screened
    and skipped carryover lines (None if all are re-screened).
    """
    carryover = books["carried_lines"]
    lookup_keys = keys.select(*LINE_KEY)
    if not can_skip_unaffected:
        lookup_keys = lookup_keys.union(
            carryover.withColumns(ingest.load_key_columns()).select(*LINE_KEY)
        )
        return carryover, find_keys_in_ledger(books, lookup_keys), None

    is_recent = col("ledger_id") > books.note(SCREENED_ID_KEY)
    recent_keys = (
        books["ledger_keys"]
        .union(_to_ledger_keys(_get_unindexed_lines(books)))
        .filter(is_recent)
    )
    affected = materialize(
        carrying.carried_under(books, lookup_keys.union(recent_keys.select(*LINE_KEY)))
    )
    # The last load's keys may span the whole index, so look up only those of carryover lines.
    lookup_keys = lookup_keys.union(
        affected.withColumns(ingest.load_key_columns()).select(*LINE_KEY)
    )
    loaded_keys = lookup_join(
        _read_candidate_keys(books, lookup_keys), lookup_keys, LINE_KEY, "left_semi"
    )
    carryover_split = carrying.waking(
        books,
        anti_join(affected, loaded_keys.filter(~is_recent), ingest.load_key_columns()),
    )
    return carryover_split.woken, loaded_keys, carryover_split
