"""Importance resampling of documents towards a target corpus (DSIR, Xie et al., 2023).

Both corpora are summarised as counts of hashed word n-grams. A document's weight is the log
likelihood ratio of its n-grams under the target and source distributions. Adding Gumbel noise and
taking the top scores then samples without replacement, in proportion to that ratio.

Texts are scanned twice, to count n-grams and to compute weights, and are never shuffled. Only one
count per bucket is collected to the driver.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    floor,
    isnotnull,
    lit,
    ln,
    sha2,
    substring,
    when,
)

from tillbook.llm.rows import (
    ROW_KEY,
    broadcast_if_small,
    join_on_row_key,
    row_key_columns,
)
from tillbook.llm.tasks import Columns, map_texts, flat_map_texts
from tillbook.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    remaining_in_segment,
    sum_segments,
)
from tillbook.operators.ordered import with_preceding_sum
from tillbook.sources.scratch import materialize, run_concurrently

# Word delimiters: every ASCII character except digits and lowercase letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Logarithms are stored as integer thousandths, so their sums don't depend on summation order.
LOG_SCALE = 1000


@dataclass(frozen=True)
class Features:
    """N-grams of 1 to `max_words` words are joined by spaces and hashed to buckets with CRC-32."""

    max_words: int = 2
    buckets: int = 10_000


@dataclass(frozen=True)
class SamplingSettings:
    """Sample `percent` of the documents with at least `min_words` words, rounded down."""

    percent: int = 10
    min_words: int = 20
    seed: int = 2024


def rank_documents(
    docs: DataFrame,
    target: DataFrame,
    features: Features = Features(),
    draw: SamplingSettings = SamplingSettings(),
) -> DataFrame:
    """Return `ROW_KEY`, n_words, n_features, weight, score and sample `rank` for each row.

    Ranks start at 1 in descending score order, with ties broken by the lower doc_id; unsampled rows
    have a null rank. Null text is treated as empty and has weight 0, and long text is not
    truncated. Duplicate rows are counted and ranked separately. Rows with a null id get the same
    noise and win ties. An empty target is treated as a uniform distribution over the buckets. Other
    columns are ignored, and empty input returns no rows.
    """
    counts = run_concurrently(
        docs.sparkSession,
        *(partial(bucket_counts, corpus, features) for corpus in (docs, target)),
    )
    weighted = add_importance_weights(
        docs.select(*row_key_columns(), "text"), compute_log_ratios(*counts), features
    )
    scored = materialize(
        weighted.drop("text").withColumn("score", col("weight") + _gumbel_noise(draw))
    )

    is_eligible = col("n_words") >= draw.min_words
    eligible = scored.filter(is_eligible).withColumns(
        {"deficit": -col("score"), "one": lit(1)}
    )
    sample_size = eligible.count() * draw.percent // 100
    ranked = with_preceding_sum(
        eligible, [], ["deficit", *ROW_KEY], "one", "ahead"
    ).select(
        *scored.columns,
        when(col("ahead") < sample_size, col("ahead") + 1).alias("rank"),
    )
    return ranked.unionByName(scored.filter(~is_eligible), allowMissingColumns=True)


def resample(
    docs: DataFrame,
    target: DataFrame,
    features: Features = Features(),
    draw: SamplingSettings = SamplingSettings(),
) -> DataFrame:
    """Return the rows sampled by `rank_documents`, unchanged and including their duplicates."""
    sampled = rank_documents(docs, target, features, draw).filter(isnotnull("rank"))
    return join_on_row_key(
        docs, broadcast_if_small(materialize(sampled.select(*ROW_KEY))), "left_semi"
    )


def bucket_counts(docs: DataFrame, features: Features) -> np.ndarray:
    """Count the n-grams in each hash bucket across all texts."""

    def count_slice(_: pa.RecordBatch, texts: pa.StringArray) -> Columns:
        hashed_ngrams = _feature_buckets(texts, features)
        counts = sum(
            np.bincount(buckets, minlength=features.buckets)
            for buckets, _ in hashed_ngrams
        )
        return np.flatnonzero(counts), counts[counts > 0]

    partial_counts = flat_map_texts(
        docs.select("text"), count_slice, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(features.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def compute_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return the scaled log ratio of each bucket's target probability to its corpus probability.

    Both sets of counts use add-one smoothing.
    """
    corpus_counts = corpus_counts + 1
    target_counts = target_counts + 1
    ratios = (
        target_counts
        * float(corpus_counts.sum())
        / (corpus_counts * float(target_counts.sum()))
    )
    return np.array(
        [math.floor(LOG_SCALE * math.log(ratio)) for ratio in ratios], np.int64
    )


def add_importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, features: Features
) -> DataFrame:
    """Add or replace n_words, n_features and `weight`, the sum of the features' `log_ratios`."""

    def compute_weights(texts: pa.StringArray) -> Columns:
        ngram_counts, weights = [], []
        for buckets, offsets in _feature_buckets(texts, features):
            ngram_counts.append(np.diff(offsets))
            weights.append(
                sum_segments(pc.take(log_ratios, buckets).to_numpy(), offsets)
            )
        return ngram_counts[0], sum(ngram_counts), sum(weights)

    return map_texts(
        docs, compute_weights, "n_words long, n_features long, weight long"
    )


def _feature_buckets(
    texts: pa.StringArray, features: Features
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram buckets and per-text offsets for unigrams, then bigrams and so on.

    An n-gram is encoded as a pair of dictionary indices: its prefix and its last word. Checksums
    are computed only for distinct pairs, incrementally from the checksum of the prefix.
    """
    tokens = pc.split_pattern_regex(pc.ascii_lower(texts), SEPARATORS)
    encoded = pc.dictionary_encode(pc.list_flatten(tokens))
    indices, token_offsets = (
        a.to_numpy().astype(np.int64) for a in (encoded.indices, tokens.offsets)
    )
    words = TokenizedTexts(encoded.dictionary, indices, token_offsets).respelled(
        encoded.dictionary
    )
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    checksums = np.fromiter(map(zlib.crc32, vocabulary), np.int64, len(vocabulary))
    ngram_codes, offsets = words.codes, words.offsets
    yield (checksums % features.buckets).take(ngram_codes), offsets

    last_words = words.codes
    for _ in range(1, features.max_words):
        extendable = np.flatnonzero(remaining_in_segment(offsets) > 1)
        last_words = last_words[extendable + 1]
        pairs = pc.dictionary_encode(
            ngram_codes[extendable] * len(vocabulary) + last_words
        )
        prefix_codes, word_codes = np.divmod(
            pairs.dictionary.to_numpy(), max(len(vocabulary), 1)
        )
        suffixes = (b" " + word for word in vocabulary[word_codes])
        checksums = np.fromiter(
            map(zlib.crc32, suffixes, checksums[prefix_codes].tolist()), np.int64
        )
        ngram_codes = pairs.indices.to_numpy().astype(np.int64)
        offsets = lengths_to_offsets(np.maximum(np.diff(offsets) - 1, 0))
        yield (checksums % features.buckets).take(ngram_codes), offsets


def _gumbel_noise(draw: SamplingSettings) -> Column:
    """Return scaled Gumbel noise derived deterministically from the seed and doc_id."""
    digest = sha2(
        concat_ws("", lit(f"{draw.seed}:"), col("doc_id").cast("string")), 256
    )
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return floor(-LOG_SCALE * ln(-ln(uniform)))
