"""Score texts with a hidden Markov language model trained on the corpus itself.

A text is tokenised into ASCII-lowercased words followed by an end-of-text token. The hidden states
emit symbols: each common word has its own symbol, and any other word is generated from its suffix
bucket's symbol in proportion to its smoothed count. This keeps the model sent to tasks at a fixed
size, while exact counts for all words stay in a table that is joined and never collected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
)

from tillbook.llm.hmm import HiddenMarkovModel
from tillbook.llm.tasks import Columns, map_texts, flat_map_texts, slice_by_bytes
from tillbook.llm.words import (
    TokenizedTexts,
    hash_strings,
    to_list_array,
    sum_segments,
    flatten_string_bytes,
)
from tillbook.operators.keyed import lookup_join
from tillbook.sources.scratch import materialize

# Pseudocount added to every word's count, including out-of-vocabulary words.
SMOOTHING = 0.1
# Symbol ids are assigned in this order: suffix buckets, end of text, common words.
SUFFIX_BUCKETS = 1024
END_SYMBOL = SUFFIX_BUCKETS
_SUFFIX_LENGTH = 3
# Emission prior: each state gets this many pseudocounts, distributed by corpus frequency.
_PRIOR_TOKENS = 2000
_SYMBOL_BYTES_PER_SLICE = 1 << 20


@dataclass(frozen=True)
class LanguageModelSettings:
    """The top `common_words` words each get a symbol. Their counts, or those of up to `held_words`
    words, are cached in each task. This keeps frequent words out of the join that looks up the
    remaining counts, and does not affect scores.
    """

    states: int = 8
    iterations: int = 6
    common_words: int = 4096
    held_words: int = 250_000
    seed: int = 0

    def __post_init__(self) -> None:
        if END_SYMBOL + self.common_words > np.iinfo(np.uint16).max:
            raise ValueError("common_words leaves symbols that don't fit in 16 bits")


@dataclass(frozen=True)
class Lexicon:
    """Cached words and counts, most frequent first, and the total smoothed count per symbol."""

    words: pd.Index
    counts: np.ndarray
    symbol_masses: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """The (word, count) table of the training texts, its totals, and the lexicon sent to tasks."""

    counts: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int
    lexicon: Lexicon


def score_corpus(
    docs: DataFrame,
    held_out: Column,
    settings: LanguageModelSettings = LanguageModelSettings(),
) -> DataFrame:
    """Train on the rows where `held_out` is false or null, and score every row.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability under a smoothed unigram model), score (under the hidden Markov
    model) and perplexity.

    Null text is treated as empty and has only the end token. Rows are scored and counted
    separately, even with null or duplicate ids. With no training rows, every token is out of
    vocabulary. Other columns are ignored, and empty input returns no rows.
    """
    flagged = docs.select(
        "doc_id", "text", coalesce(held_out, lit(False)).alias("held_out")
    )
    vocabulary = count_words(flagged.where("NOT held_out"), settings)
    encoded = encode(flagged, vocabulary)
    model = train(encoded.where("NOT held_out"), vocabulary, settings)
    return score(encoded, vocabulary, model)


def count_words(docs: DataFrame, settings: LanguageModelSettings) -> Vocabulary:
    """Count every word in `docs`. Only per-suffix totals and the cached words are collected."""
    partial_counts = flat_map_texts(
        docs.select("text"), _count_slice, "word string, ending int, n long"
    )
    counts = materialize(
        partial_counts.groupBy("word", "ending").agg(F.sum("n").alias("count"))
    )
    frequency_level = length(F.bin("count"))
    totals = (
        counts.groupBy("ending", frequency_level.alias("level"))
        .agg(count("*").alias("words"), F.sum("count").alias("tokens"))
        .toArrow()
        .to_pandas()
    )
    # Words that occur only once are never cached, so the join is exercised at every corpus size.
    cumulative_words = totals.groupby("level")["words"].sum()[::-1].cumsum()
    cutoff_level = max(
        [1, *cumulative_words.index[cumulative_words > settings.held_words]]
    )
    cached = counts.where(frequency_level > cutoff_level).toArrow()
    if len(cached) < settings.common_words and cutoff_level > 1:
        by_frequency = counts.where("count > 1").orderBy(desc("count"), "word")
        cached = by_frequency.limit(settings.common_words).toArrow()
    cached = cached.sort_by(
        [("count", "descending"), ("word", "ascending")]
    ).to_pandas()

    n_texts = docs.count()
    common = cached[: settings.common_words]
    rare_words, rare_tokens = (
        np.bincount(totals["ending"], totals[total_col], SUFFIX_BUCKETS)
        - np.bincount(common["ending"], common_weights, SUFFIX_BUCKETS)
        for total_col, common_weights in (("words", None), ("tokens", common["count"]))
    )
    masses = np.concatenate(
        [rare_tokens + SMOOTHING * rare_words, [n_texts], common["count"]]
    )
    return Vocabulary(
        counts.select("word", "count"),
        n_texts,
        int(totals["tokens"].sum()) + n_texts,
        int(totals["words"].sum()) + (n_texts > 0),
        Lexicon(
            pd.Index(cached["word"], dtype=object),
            cached["count"].to_numpy(),
            masses + SMOOTHING,
        ),
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each text as two bytes per token, and list its words that aren't in the lexicon."""
    encoded = map_texts(
        docs,
        partial(_encode_slice, vocabulary.lexicon),
        "symbols binary, n_held long, held_log double, other_words array<string>",
    )
    return materialize(
        encoded.drop("text").withColumn("row", monotonically_increasing_id())
    )


def train(
    encoded: DataFrame, vocabulary: Vocabulary, settings: LanguageModelSettings
) -> HiddenMarkovModel:
    """Train with Baum-Welch, aggregating the expected counts in one shuffle per iteration."""
    masses = vocabulary.lexicon.symbol_masses
    n_states = settings.states
    symbol_probs = masses / masses.sum()
    # High initial self-transition probabilities make the states converge to languages and styles
    # in few iterations.
    noise = np.random.default_rng(settings.seed).exponential(
        size=(n_states, len(symbol_probs))
    )
    model = _normalise_weights(
        np.ones(n_states), 1 + 50 * n_states * np.eye(n_states), symbol_probs * noise
    )
    for _ in range(settings.iterations):
        totals = (
            encoded.select("symbols")
            .mapInArrow(
                partial(_compute_expected_counts, model),
                "cell long, counts array<double>",
            )
            .groupBy("cell")
            .agg(*(F.sum(col("counts")[state]) for state in range(n_states)))
            .toArrow()
        )
        counts = np.zeros((n_states, 1 + n_states + len(symbol_probs)))
        counts[:, totals["cell"].to_numpy()] = [
            column.to_numpy() for column in totals.columns[1:]
        ]
        start_counts, transition_counts, emission_counts = np.split(
            counts, [1, 1 + n_states], axis=1
        )
        model = _normalise_weights(
            start_counts[:, 0] + SMOOTHING,
            transition_counts + SMOOTHING,
            emission_counts + _PRIOR_TOKENS * symbol_probs,
        )
    return model


def score(
    encoded: DataFrame, vocabulary: Vocabulary, model: HiddenMarkovModel
) -> DataFrame:
    """Replace the columns added by `encode` with the score columns described in `score_corpus`."""
    log_masses = np.log10(vocabulary.lexicon.symbol_masses)

    @arrow_udf("double")
    def score_symbols(sequences: pa.Array) -> pa.Array:
        """Return each sequence's log10 likelihood minus the sum of its symbols' log10 masses."""
        slice_scores = [
            model.log10_likelihoods(symbols, offsets)
            - sum_segments(log_masses[symbols], offsets)
            for symbols, offsets in _symbol_slices(sequences)
        ]
        return pa.array(np.concatenate([[], *slice_scores]))

    uncached_words = encoded.select("row", explode("other_words").alias("word"))
    smoothed_count = coalesce("count", lit(0)) + SMOOTHING
    uncached_stats = (
        lookup_join(uncached_words, vocabulary.counts, ["word"])
        .groupBy("row")
        .agg(
            count("count").alias("n_found"),
            F.sum(log10(smoothed_count)).alias("found_log"),
        )
    )
    with_symbol_scores = encoded.withColumns(
        {
            "n_tokens": (length("symbols") / 2).cast("long"),
            "symbols_log": score_symbols("symbols"),
        }
    )
    log_end_count = float(np.log10(vocabulary.texts + SMOOTHING))
    log_total_count = float(
        np.log10(vocabulary.tokens + SMOOTHING * (vocabulary.distinct_tokens + 1))
    )
    log_count_sum = col("held_log") + coalesce("found_log", lit(0.0)) + log_end_count
    n_known = col("n_held") + coalesce("n_found", lit(0)) + int(vocabulary.texts > 0)
    return (
        with_symbol_scores.join(uncached_stats, "row", "left")
        .withColumns(
            {
                "n_known": n_known,
                "train_tokens": lit(vocabulary.tokens).cast("long"),
                "base_score": log_count_sum - col("n_tokens") * log_total_count,
                "score": log_count_sum + col("symbols_log"),
            }
        )
        .withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))
        .drop(
            *uncached_stats.columns,
            "symbols",
            "n_held",
            "held_log",
            "other_words",
            "symbols_log",
        )
    )


def _normalise_weights(*weights: np.ndarray) -> HiddenMarkovModel:
    return HiddenMarkovModel(
        *(array / array.sum(axis=-1, keepdims=True) for array in weights)
    )


def _suffix_buckets(words: pa.StringArray) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH).dictionary_encode()
    return (hash_strings(suffixes.dictionary) % SUFFIX_BUCKETS).astype(np.int32)[
        suffixes.indices.to_numpy()
    ]


def _count_slice(_: pa.RecordBatch, texts: pa.StringArray) -> Columns:
    words = TokenizedTexts.split(pc.ascii_lower(texts))
    counts = np.bincount(words.codes, minlength=len(words.spellings))
    distinct_words = words.spellings.filter(counts > 0)
    return distinct_words, _suffix_buckets(distinct_words), counts[counts > 0]


def _encode_slice(lexicon: Lexicon, texts: pa.StringArray) -> Columns:
    words = TokenizedTexts.split(pc.ascii_lower(texts))
    rank = lexicon.words.get_indexer(
        pd.Index(words.spellings.to_numpy(False), dtype=object)
    )
    is_common = (rank >= 0) & (END_SYMBOL + 1 + rank < len(lexicon.symbol_masses))
    symbol_by_code = np.where(
        is_common, END_SYMBOL + 1 + rank, _suffix_buckets(words.spellings)
    ).astype(np.uint16)
    symbols = np.insert(symbol_by_code[words.codes], words.offsets[1:], END_SYMBOL)
    byte_offsets = (words.offsets + np.arange(len(words.offsets))).astype(
        np.int32
    ) * symbols.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(symbols)]

    cached_log_counts = np.zeros(len(rank))
    cached_log_counts[rank >= 0] = np.log10(lexicon.counts[rank[rank >= 0]] + SMOOTHING)
    uncached_positions = np.flatnonzero((rank < 0)[words.codes])
    uncached_offsets = np.searchsorted(uncached_positions, words.offsets)
    return (
        pa.Array.from_buffers(pa.binary(), len(texts), buffers),
        words.lengths - np.diff(uncached_offsets),
        sum_segments(cached_log_counts[words.codes], words.offsets),
        to_list_array(
            words.spellings.take(words.codes[uncached_positions]), uncached_offsets
        ),
    )


def _symbol_slices(
    sequences: pa.BinaryArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for row_slice in slice_by_bytes(sequences, _SYMBOL_BYTES_PER_SLICE):
        data, offsets = flatten_string_bytes(sequences[row_slice])
        yield data.view(np.uint16), offsets // 2


def _compute_expected_counts(
    model: HiddenMarkovModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum `HiddenMarkovModel.expected_counts` over a partition; emit a row per non-zero column."""
    n_states, n_symbols = model.emissions.shape
    counts = np.zeros((n_states, 1 + n_states + n_symbols))
    for batch in batches:
        for sequences in _symbol_slices(batch["symbols"]):
            counts += model.expected_counts(*sequences)
    nonzero_columns = np.flatnonzero(counts.any(axis=0))
    counts_by_column = to_list_array(
        counts.T[nonzero_columns].ravel(),
        np.arange(len(nonzero_columns) + 1) * n_states,
    )
    yield pa.record_batch([nonzero_columns, counts_by_column], ["cell", "counts"])
