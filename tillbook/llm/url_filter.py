"""Classify web pages as allowed or blocked using only their URL.

Allow and block rules take precedence. All other URLs are classified by logistic regression on
hashed character n-grams of the host and path, which also detects blocked words in unseen names.
Scoring needs no shuffle, so it is unaffected by skew towards a single host.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    regexp_extract,
    when,
    xxhash64,
)

from tillbook.llm.labelled import SampleLimits, sample_labelled
from tillbook.llm.rows import unique_column_name
from tillbook.llm.tasks import map_texts, slice_by_bytes
from tillbook.llm.url_rules import ALLOW, BLOCK, Rules, lowercase_host, with_best_rule
from tillbook.llm.words import hash_character_ngrams

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Each byte of an address produces several n-grams, so use small slices to limit memory use.
_ADDRESS_BYTES_PER_SLICE = 1 << 18


@dataclass(frozen=True)
class UrlSettings:
    """Hyperparameters of the URL model.

    Host and path n-grams of the given `widths` are hashed separately, into `buckets` buckets each.
    The model is fitted on a `sample` of the labelled URLs with `steps` iterations of accelerated
    gradient descent, minimizing mean log loss plus `penalty` times half the squared L2 norm of the
    weights.
    """

    widths: tuple[int, ...] = (3, 4, 5)
    buckets: int = 1 << 16
    sample: SampleLimits = SampleLimits(rows=10_000, text_bytes=1 << 19)
    steps: int = 400
    penalty: float = 1e-4


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model. `weights` holds the host buckets, path buckets, then the bias."""

    settings: UrlSettings
    weights: np.ndarray

    def scores(self, addresses: pa.StringArray) -> np.ndarray:
        """Return the probability that each address (host plus path) should be blocked."""
        chunks = slice_by_bytes(addresses, _ADDRESS_BYTES_PER_SLICE)
        logits = [
            _extract_features(addresses[chunk], self.settings).times(self.weights)
            for chunk in chunks
        ]
        return _sigmoid(np.concatenate([[], *logits]))


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Rules = (), block_threshold: float = 0.5
) -> DataFrame:
    """Add or replace `host`, `path`, the model's `score`, the matching `rule` and the `verdict`.

    `rules` is a short list or a DataFrame of any size; see `with_best_rule`. The longest matching
    rule wins, and block rules win ties. If no rule matches, a page is blocked when its score exceeds
    `block_threshold`. A URL that is null or lacks :// has an empty host and path and is scored by
    the bias alone. Long URLs are not truncated. Rows are processed independently, so null or
    duplicate ids have no effect. Empty input produces empty output.
    """
    address_col = unique_column_name(pages, "address")
    rule_col = unique_column_name(pages, "fitting")
    matched_df = with_best_rule(
        pages.withColumns(parse_url_parts(col("url"))), rules, rule_col
    )
    scored_df = map_texts(
        matched_df.withColumn(address_col, concat("host", "path")),
        lambda addresses: [model.scores(addresses)],
        "score double",
        column=address_col,
    )
    prediction = when(col("score") > block_threshold, BLOCK).otherwise(ALLOW)
    rule = col(rule_col)
    verdict = coalesce(rule["verdict"], prediction)
    return scored_df.withColumns({"rule": rule["name"], "verdict": verdict}).drop(
        address_col, rule_col
    )


def parse_url_parts(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased `host` and the `path`, excluding any query or fragment."""
    text = make_valid_utf8(coalesce(url.cast("string"), lit("")))
    host, path = (
        regexp_extract(text, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return {"host": lowercase_host(host), "path": path}


def train_url_model(
    labelled_df: DataFrame, settings: UrlSettings = UrlSettings()
) -> UrlModel:
    """Fit a model on a bounded sample of `labelled_df` (url, label; 1 is block and 0 is allow).

    Addresses are deduplicated per label. Other labels and URLs with no host or path are ignored.
    """
    address = concat(*parse_url_parts(col("url")).values())
    examples_df = labelled_df.select(
        xxhash64(address).alias("doc_id"), address.alias("text"), "label"
    )
    texts_df = examples_df.drop("label").distinct()
    return fit_url_model(
        *sample_labelled(texts_df, examples_df, settings.sample), settings
    )


def fit_url_model(
    addresses: pa.StringArray, labels: np.ndarray, settings: UrlSettings = UrlSettings()
) -> UrlModel:
    """Fit a model on in-memory addresses (host plus path). With no examples, every score is 0.5."""
    weights = np.zeros(2 * settings.buckets + 1, np.float32)
    if not len(labels):
        return UrlModel(settings, weights)

    features = _extract_features(addresses, settings)
    active_columns, columns = np.unique(features.columns, return_inverse=True)
    features = features._replace(columns=columns)
    # The host, path and bias features each have unit norm, and the second derivative of the log
    # loss is at most 1/4, which bounds the Lipschitz constant of the gradient.
    lipschitz = 3 / 4 + settings.penalty
    inv_sqrt_condition = np.sqrt(settings.penalty / lipschitz)
    current = lookahead = np.zeros(len(active_columns))
    for _ in range(settings.steps):
        residuals = (_sigmoid(features.times(lookahead)) - labels) / len(labels)
        gradient = np.bincount(columns, residuals[features.rows] * features.values)
        previous = current
        current = lookahead - (gradient + settings.penalty * lookahead) / lipschitz
        lookahead = current + (1 - inv_sqrt_condition) / (1 + inv_sqrt_condition) * (
            current - previous
        )
    weights[active_columns] = current
    return UrlModel(settings, weights)


class _SparseFeatures(NamedTuple):
    """A sparse matrix in COO format, with one row per address and one column per weight."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns] * self.values)


def _extract_features(
    addresses: pa.StringArray, settings: UrlSettings
) -> _SparseFeatures:
    """Build binary hashed n-gram features, L2-normalized separately for the host and the path.

    This stops a long path from outweighing its host, or a repeated word from outweighing the rest.
    """
    num_rows = len(addresses)
    buckets = settings.buckets
    parts = pc.extract_regex(
        pc.ascii_lower(addresses), "(?s)(?P<host>[^/]*)(?P<path>.*)"
    ).flatten()
    entries = [
        (
            np.arange(num_rows),
            np.full(num_rows, len(parts) * buckets),
            np.ones(num_rows),
        )
    ]
    for part_index, texts in enumerate(parts):
        ngrams, offsets = hash_character_ngrams(texts, settings.widths, buckets)
        flat_indices = ngrams + buckets * np.repeat(
            np.arange(num_rows), np.diff(offsets)
        )
        rows, columns = np.divmod(
            pc.unique(flat_indices[ngrams > 0]).to_numpy(), buckets
        )
        entries.append(
            (rows, part_index * buckets + columns, 1 / np.sqrt(np.bincount(rows)[rows]))
        )
    return _SparseFeatures(*map(np.concatenate, zip(*entries)))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))
