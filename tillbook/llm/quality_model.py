"""Quality classifier based on supervised subword embeddings, following Joulin et al. (2016).

A document is represented as the average of learned embeddings for its words, character n-grams and
word bigrams, all hashed into a fixed number of buckets. A softmax layer over that average predicts
the class. Case and punctuation are preserved because both help identify low-quality text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.labelled import SampleLimits, sample_labelled
from tillbook.llm.tasks import map_texts
from tillbook.llm.words import (
    TokenizedTexts,
    hash_to_bucket,
    hash_character_ngrams,
    hash_strings,
    remaining_in_segment,
    sum_segments,
    hash_windows,
)

NGRAM_WIDTHS = (2, 3, 4)
# All bigrams of two identical words share this bucket, so repetition is learned once for all words.
_REPEATED_WORD_BUCKET = 1
# A word has about 20 n-grams. Down-weight them so they don't dominate the word and bigram features.
_NGRAM_WEIGHT = 0.25


@dataclass(frozen=True)
class QualitySettings:
    """Training hyperparameters. The model is fitted on a `sample` of the labelled documents, one
    document per step, with a learning rate that decays linearly from `rate` to 0.
    """

    buckets: int = 1 << 19
    dimensions: int = 8
    sample: SampleLimits = SampleLimits()
    steps: int = 12_000
    rate: float = 15.0
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, plus the softmax output layer for classes 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace `output_col` with the probability that the full text has label 1.

    Null texts and texts without words have no features and score 0. Only the text column is read,
    so null or duplicate ids have no effect. Empty input produces empty output.
    """
    # Averaging and the output layer are both linear, so tasks only need the precomputed product.
    bucket_logits = model.embeddings @ model.output
    bias = model.bias
    return map_texts(
        docs,
        lambda texts: [_predict_scores(bucket_logits, bias, texts)],
        f"`{output_col}` double",
    )


def train_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train a model on a bounded sample of the documents in `labels` (doc_id, label; 1 is good)."""
    return fit_quality(*sample_labelled(docs, labels, settings.sample), settings)


def fit_quality(
    texts: pa.StringArray,
    labels: np.ndarray,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit a model using stochastic gradient descent with class-balanced sampling.

    With no training data, the model scores 0.5 for any text that contains a word.
    """
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
    output = rng.normal(0, 1, (settings.dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    if not len(labels):
        return QualityModel(embeddings, output, bias)

    doc_features = [
        _Features(texts[i : i + 1], settings.buckets).shares()
        for i in range(len(texts))
    ]
    sample_weights = 1 / np.bincount(labels)[labels]
    sampled_indices = rng.choice(
        len(labels), settings.steps, p=sample_weights / sample_weights.sum()
    )
    for step, index in enumerate(sampled_indices):
        learning_rate = settings.rate * (1 - step / settings.steps)
        buckets, weights = doc_features[index]
        vectors = embeddings.take(buckets, axis=0)
        doc_embedding = weights @ vectors
        error = _softmax(doc_embedding @ output + bias)
        error[labels[index]] -= 1
        embeddings[buckets] = vectors - np.outer(
            weights, learning_rate * (output @ error)
        )
        # The output layer is updated on every step, so it uses a much lower learning rate.
        output -= 0.01 * learning_rate * np.outer(doc_embedding, error)
        bias -= 0.01 * learning_rate * error
    return QualityModel(embeddings, output, bias)


class _Features:
    """Hashed features of a batch: word and n-gram buckets per distinct word, bigrams per token."""

    def __init__(self, texts: pa.StringArray, buckets: int):
        self.words = words = TokenizedTexts.split(texts)
        hashes = hash_strings(words.spellings)
        self.wholes = hash_to_bucket(hashes, buckets)
        self.ngrams, self.offsets = hash_character_ngrams(
            words.spellings, NGRAM_WIDTHS, buckets
        )
        self.pairs = hash_to_bucket(hash_windows(hashes[words.codes], 2), buckets)
        self.pairs[:-1][words.codes[:-1] == words.codes[1:]] = _REPEATED_WORD_BUCKET
        self.pairs[remaining_in_segment(words.offsets) < 2] = 0

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Return the weighted sum of `values` over each text's buckets."""
        ngram_sums = sum_segments(
            values[self.ngrams].sum(axis=0, dtype=np.float64), self.offsets
        )
        word_sums = values[self.wholes] + _NGRAM_WEIGHT * ngram_sums
        return sum_segments(
            word_sums[self.words.codes] + values[self.pairs], self.words.offsets
        )

    def shares(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct buckets across all texts and their normalised weights."""
        word_counts = np.bincount(self.words.codes, minlength=len(self.wholes))
        ngram_counts = np.tile(
            np.repeat(word_counts, np.diff(self.offsets)), len(NGRAM_WIDTHS)
        )
        buckets = np.concatenate([self.wholes, self.ngrams.ravel(), self.pairs])
        weights = np.concatenate(
            [word_counts, _NGRAM_WEIGHT * ngram_counts, np.ones(len(self.pairs))]
        )
        unique_buckets, inverse = np.unique(buckets[buckets > 0], return_inverse=True)
        sums = np.bincount(inverse, weights[buckets > 0])
        return unique_buckets.astype(np.int32), (sums / max(sums.sum(), 1)).astype(
            np.float32
        )


def _predict_scores(
    bucket_logits: np.ndarray, bias: np.ndarray, texts: pa.StringArray
) -> np.ndarray:
    features = _Features(texts, len(bucket_logits))
    total_weight = np.maximum(features.totals(np.arange(len(bucket_logits)) > 0), 1)
    logits = np.column_stack(
        [features.totals(values) / total_weight for values in bucket_logits.T]
    )
    return _softmax(logits + bias)[:, 1] * (features.words.lengths > 0)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
