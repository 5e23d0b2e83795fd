"""Detect benchmark contamination in documents, even where numbers, names or units were changed.

Documents and benchmark items are converted to templates and joined on the hashes of their word
windows (n-grams). Document windows are prefiltered with a Bloom filter of the benchmark windows to
reduce the shuffle. The filter size is capped; a larger benchmark sends more false positives to the
join but does not change the result. Documents are never joined to each other, and adaptive query
execution handles skew from very frequent windows. Common phrases that many items share but that
are too short for a match do not generate candidate pairs either.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count_distinct,
    desc,
    desc_nulls_last,
    explode,
    expr,
    flatten,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillbook.llm.rows import (
    ROW_KEY,
    broadcast_if_small,
    join_on_row_key,
    row_key_columns,
)
from tillbook.llm.tasks import Columns, flat_map_texts
from tillbook.llm.templates import WINDOW_SCHEMA, WordKind, extract_windows
from tillbook.operators.keyed import lookup_join
from tillbook.sources.scratch import materialize

FILTER_BITS_PER_WINDOW = 256
MAX_FILTER_BITS = 1 << 27


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for matching. A document matches an item if matching windows cover at least
    `enough_words` of the item's words, or at least the fraction `enough_share` of them.

    Windows are `window_words` words long, and a shorter item forms a single window. Items shorter
    than `phrase_words` are too common in prose, so they match only a whole line. Words with changed
    values count only if the covered words include at least `enough_literals` literals (non-slot
    words), or half the item's word count; otherwise all lists of numbers or names would match.
    """

    window_words: int = 8
    phrase_words: int = 4
    enough_words: int = 13
    enough_share: float = 0.6
    enough_literals: int = 3

    def is_enough(self, n_words: Column) -> Column:
        """True if covering `n_words` of the row's `item_words` meets the match threshold."""
        return (n_words >= self.enough_words) | (
            n_words / col("item_words") >= self.enough_share
        )


def flag_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Add `contaminated` and `n_items` to each row, plus `item_id`, `coverage` and
    `reparameterised` for the item with the highest coverage. Ties are broken by lowest item_id.

    Existing columns with these names are replaced. Null and empty texts are clean, and long texts
    are scanned in full. Each row is evaluated on its own text, even if its id is null or
    duplicated. An empty benchmark marks all rows clean, and empty input produces empty output.
    """
    best_match = F.min(
        struct(-col("coverage"), "item_id", "coverage", "reparameterised")
    )
    flags_df = (
        find_item_matches(docs_df, benchmark, rules)
        .groupBy(*ROW_KEY)
        .agg(F.count("*").alias("n_items"), best_match.alias("best"))
        .withColumn("contaminated", lit(True))
    )
    columns = [
        "contaminated",
        "n_items",
        "best.item_id",
        "best.coverage",
        "best.reparameterised",
    ]
    defaults = {
        "contaminated": False,
        "n_items": 0,
        "coverage": 0.0,
        "reparameterised": False,
    }
    return join_on_row_key(docs_df, flags_df.select(*ROW_KEY, *columns)).withColumns(
        {name: coalesce(name, lit(value)) for name, value in defaults.items()}
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag and return the rest unchanged."""
    contaminated_df = materialize(
        find_item_matches(docs_df, benchmark, rules).select(*ROW_KEY).distinct()
    )
    return join_on_row_key(docs_df, broadcast_if_small(contaminated_df), "left_anti")


def find_item_matches(
    docs_df: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per document and matching item of `benchmark` (item_id, text).

    The columns are `ROW_KEY`, item_id, coverage (the fraction of the item's words matched) and
    reparameterised (whether any slot value differs). Items are deduplicated by text, keeping the
    lowest item_id.
    """
    coverage = col("words") / col("item_words")
    return (
        _covered_words(find_matching_windows(docs_df, benchmark, rules), rules)
        .groupBy(*ROW_KEY, "item", "item_id", "item_words")
        .agg(
            count_distinct("word").alias("words"),
            F.max("changed").alias("reparameterised"),
        )
        .filter(rules.is_enough(col("words")))
        .select(*ROW_KEY, "item_id", coverage.alias("coverage"), "reparameterised")
    )


def find_matching_windows(
    docs_df: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return one row per matching window pair, for each document and item that share an anchor.

    Only anchor windows use the hash alone as the join key. An item's other windows are joined only
    to candidate documents, i.e. those that contain one of its anchors.
    """
    items_df = materialize(_with_anchors(_build_item_windows(benchmark, rules), rules))
    width_counts = dict(items_df.groupBy(size("kinds")).count().collect())
    prefilter = partial(
        _probe_bloom_filter, _build_bloom_filter(items_df, sum(width_counts.values()))
    )
    keyed_df = docs_df.select(*row_key_columns(), "text")
    probes_df = _extract_windows(
        keyed_df, [*width_counts] or [rules.window_words], rules.phrase_words, prefilter
    )
    row_key = struct(*ROW_KEY).alias("row")
    probes_df = materialize(probes_df.select(row_key, "window", "position", "values"))

    anchor_matches_df = lookup_join(
        probes_df, items_df.filter("is_anchor"), ["window"], "inner"
    )
    candidates_df = anchor_matches_df.select("row", "item").distinct()
    candidate_windows_df = lookup_join(
        candidates_df, items_df.filter("NOT is_anchor"), ["item"], "inner"
    )
    other_matches_df = lookup_join(
        probes_df, candidate_windows_df, ["row", "window"], "inner"
    )
    return (
        anchor_matches_df.unionByName(other_matches_df)
        .select("row.*", "*")
        .drop("row", "is_anchor")
    )


def _with_anchors(items_df: DataFrame, rules: MatchRules) -> DataFrame:
    """Add `is_anchor` such that every match of an item includes at least one anchor window.

    All windows are anchors except the item's `is_bare` windows, which cannot match on their own,
    followed by its most frequent windows, as long as their combined span is too short for a match.
    """
    shared_df = (
        items_df.groupBy("window").agg(F.count("*").alias("uses")).filter("uses > 1")
    )
    sort_keys = desc("is_bare"), desc_nulls_last("uses"), "item_position"
    cumulative_window = Window.partitionBy("item").orderBy(*sort_keys)
    end = F.max(col("item_position") + size("kinds")).over(cumulative_window)
    span = end - F.min("item_position").over(cumulative_window)
    is_anchor = ~col("is_bare") & (isnull("uses") | rules.is_enough(span))
    flagged_df = lookup_join(items_df, shared_df, ["window"]).withColumn(
        "is_anchor", is_anchor
    )
    return flagged_df.drop("uses", "is_bare")


def _covered_words(matches_df: DataFrame, rules: MatchRules) -> DataFrame:
    """Return one row per item occurrence and covered `word` position in the item.

    An occurrence groups the matches with the same offset between document and item, so its size is
    bounded by the item's length. Its slots are consistent if each item value maps to a single
    document value and distinct names remain distinct. If the slots are inconsistent, or there are
    too few literal words, only verbatim windows count.
    """

    def collect_union(array_col: Column) -> Column:
        return array_distinct(flatten(collect_set(array_col)))

    words = arrays_zip("kinds", "item_values", "values")
    slots = F.filter(words, lambda word: word["kinds"] != WordKind.LITERAL.value)
    names = F.filter(words, lambda word: word["kinds"] == WordKind.NAME.value)
    bindings = transform(
        slots, lambda slot: xxhash64(slot["item_values"], slot["values"])
    )
    bindings_unique = size(collect_union(bindings)) == size(
        collect_union(slots["item_values"])
    )
    names_distinct = size(collect_union(names["item_values"])) == size(
        collect_union(names["values"])
    )
    is_verbatim = col("item_values") == col("values")
    span = sequence("item_position", col("item_position") + size("kinds") - 1)
    literals = F.filter(
        span, lambda _, index: col("kinds")[index] == WordKind.LITERAL.value
    )
    min_literals = least(lit(rules.enough_literals), col("item_words") / 2)
    offset = (col("position") - col("item_position")).alias("distance")
    pair_key = [*ROW_KEY, "item", "item_id", "item_words"]
    occurrences_df = matches_df.groupBy(*pair_key, offset).agg(
        (
            bindings_unique
            & names_distinct
            & (size(collect_union(literals)) >= min_literals)
        ).alias("consistent"),
        F.max(~is_verbatim).alias("differs"),
        collect_union(span).alias("matched"),
        collect_union(when(is_verbatim, span)).alias("quoted"),
    )
    covered = when(col("consistent"), col("matched")).otherwise(col("quoted"))
    is_changed = col("consistent") & col("differs")
    return occurrences_df.select(
        *pair_key, is_changed.alias("changed"), explode(covered).alias("word")
    )


def _build_item_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    items_df = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    widths = range(1, rules.window_words + 1)
    renames = {
        "position": "item_position",
        "text_words": "item_words",
        "values": "item_values",
    }
    return materialize(
        _extract_windows(items_df.withColumn("item", xxhash64("text")), widths)
        .filter(size("kinds") == least("text_words", lit(rules.window_words)))
        .withColumnsRenamed(renames)
    )


def _extract_windows(df: DataFrame, *args) -> DataFrame:
    """Apply `templates.extract_windows` to each text, passing through the row's other columns."""
    key_schema = df.drop("text").schema

    def process_batch(batch: pa.RecordBatch, texts: pa.StringArray) -> Columns:
        row_indices, columns = extract_windows(texts, *args)
        return [*batch.select(key_schema.names).take(row_indices).columns, *columns]

    return flat_map_texts(
        df, process_batch, StructType([*key_schema, *StructType.fromDDL(WINDOW_SCHEMA)])
    )


def _build_bloom_filter(items_df: DataFrame, count: int) -> np.ndarray:
    """Build a Bloom filter as a byte array, setting one bit for each half of every window hash."""
    n_bits = min(
        1 << ((count + 1) * FILTER_BITS_PER_WINDOW).bit_length(), MAX_FILTER_BITS
    )
    hash_halves = array("window", shiftrightunsigned("window", 32))
    nonzero_cells = (
        items_df.select(explode(hash_halves).alias("half"))
        .groupBy(shiftright(col("half").bitwiseAND(n_bits - 1), 6).alias("cell"))
        .agg(expr("bit_or(shiftleft(1L, int(half & 63)))").alias("bits"))
        .toArrow()
    )
    cells = np.zeros(n_bits // 64, "<i8")
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells.view(np.uint8)


def _probe_bloom_filter(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that the Bloom filter might contain."""

    def is_bit_set(hash_halves: np.ndarray) -> np.ndarray:
        bit_indices = hash_halves.view(np.int64) & (8 * len(bitmap) - 1)
        return (
            (bitmap[bit_indices >> 3] >> (bit_indices.astype(np.uint8) & 7)) & 1
        ).view(bool)

    candidates = np.flatnonzero(is_bit_set(hashes))
    return candidates[is_bit_set(hashes[candidates] >> 32)]
