"""Toxicity scoring with a recurrent network over overlapping sliding windows of a text.

Each word is represented by its word embedding concatenated with its pooled character n-gram
embeddings, so unseen variants of an insult are still detected. A text's score is the maximum over
its windows. Labels are document-level, so training alternates between selecting each document's
highest-scoring window and training on those windows (multiple-instance learning).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillbook.llm.gru import Adam, ForwardPass, Weights, sigmoid
from tillbook.llm.labelled import SampleLimits, sample_labelled
from tillbook.llm.tasks import map_texts, slice_by_bytes
from tillbook.llm.words import (
    PUNCTUATION,
    TokenizedTexts,
    hash_to_bucket,
    hash_character_ngrams,
    hash_strings,
    lengths_to_offsets,
    positions_in_segment,
    sum_segments,
    split_segments,
)

NGRAM_WIDTHS = (4, 5, 6)
_WINDOWS_PER_BATCH = 512
_SPELLING_BYTES_PER_BATCH = 1 << 16
# Scales the sum of a word's roughly twenty n-gram embeddings to the magnitude of one embedding.
# Words longer than `_LONG_WORD_LENGTH`, including padding, are scaled down further.
_NGRAM_SCALE = 0.25
_LONG_WORD_LENGTH = 20
_CONFIDENCE_Z_SCORE = 3.5


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters of the toxicity model.

    Windows contain `window_words` words and start every `stride_words` words. The network is
    trained on a `sample` of the labelled documents for `passes` passes of `steps_per_pass` batches.
    After the first pass, training assumes that a clean text is mislabelled as toxic with
    probability `label_noise`.
    """

    window_words: int = 32
    stride_words: int = 24
    buckets: int = 1 << 18
    dimensions: int = 8
    hidden: int = 8
    sample: SampleLimits = SampleLimits()
    passes: int = 3
    steps_per_pass: int = 80
    batch_windows: int = 64
    network_rate: float = 0.01
    embedding_rate: float = 0.3
    label_noise: float = 0.25
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """An embedding table for hashed words and n-grams, and the recurrent network's weights."""

    settings: ToxicitySettings
    embeddings: np.ndarray
    weights: Weights

    def scores(self, texts: pa.StringArray) -> np.ndarray:
        """Return each text's maximum toxicity probability over its windows."""
        words = _split_normalized_words(texts)
        windows, offsets = _build_windows(words, self.settings)
        max_logits = np.maximum.reduceat(
            self.logits(words.spellings, windows), offsets[:-1]
        )
        return np.where(words.lengths > 0, sigmoid(max_logits.astype(np.float64)), 0.0)

    def logits(self, vocab: pa.StringArray, windows: np.ndarray) -> np.ndarray:
        """Return the logit of each window, given as a row of indices into `vocab`."""
        vectors = _stack_with_padding(
            self.embeddings,
            *(
                _SpellingFeatures(vocab[chunk], len(self.embeddings)).vectors(
                    self.embeddings
                )
                for chunk in slice_by_bytes(vocab, _SPELLING_BYTES_PER_BATCH)
            ),
        )
        batches = np.split(
            windows, range(_WINDOWS_PER_BATCH, len(windows), _WINDOWS_PER_BATCH)
        )
        return np.concatenate(
            [
                ForwardPass(self.weights, vectors.take(batch.T, axis=0)).logits
                for batch in batches
            ]
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace `output_col` with the probability, from 0 to 1, that the full text is toxic.

    A text that is null or has no words scores 0. Only the text column is used, so null or duplicate
    ids have no effect. Empty input produces empty output.
    """
    return map_texts(
        docs, lambda texts: [model.scores(texts)], f"`{output_col}` double"
    )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents in `labels` (doc_id, label; 1 is toxic)."""
    return fit_toxicity(*sample_labelled(docs, labels, settings.sample), settings)


def fit_toxicity(
    texts: pa.StringArray,
    labels: np.ndarray,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on in-memory texts.

    If either class is missing, training is skipped and the model predicts the smoothed fraction of
    toxic labels for every text that contains a word.
    """
    rng = np.random.default_rng(settings.seed)
    weights = Weights.initial(2 * settings.dimensions, settings.hidden, rng)
    embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
    model = ToxicityModel(settings, embeddings, weights)
    num_clean, num_toxic = np.bincount(labels, minlength=2)
    if not (num_clean and num_toxic):
        weights.output_bias[:] = np.log((num_toxic + 1) / (num_clean + 1))
        return model

    words = _split_normalized_words(texts)
    windows, offsets = _build_windows(words, settings)
    # Initialize each bucket with its log-count ratio, which also ranks windows for the first pass.
    embeddings[:, 0] = _compute_log_count_ratios(words, labels, settings.buckets)
    word_scores = [
        _SpellingFeatures(words.spellings[chunk], settings.buckets)
        .vectors(embeddings)
        .sum(axis=1)
        for chunk in slice_by_bytes(words.spellings, _SPELLING_BYTES_PER_BATCH)
    ]
    logits = np.concatenate([*word_scores, [0]])[windows].max(axis=1)
    clean_windows = np.flatnonzero(np.repeat(labels, np.diff(offsets)) == 0)
    optimiser = Adam(weights, settings.network_rate)
    samples_per_pool = settings.batch_windows // 4
    targets = np.repeat(np.float32([1, 1, 0, 0]), samples_per_pool)
    label_noise = 0.0
    for pass_index in range(settings.passes):
        if pass_index:
            logits, label_noise = (
                model.logits(words.spellings, windows),
                settings.label_noise,
            )
        top_windows = offsets[:-1] + [
            segment.argmax() for segment in split_segments(logits, offsets)
        ]
        pools = (
            top_windows[labels == 1],
            top_windows[labels == 1],
            top_windows[labels == 0],
            clean_windows,
        )
        for _ in range(settings.steps_per_pass):
            batch = np.concatenate(
                [rng.choice(pool, samples_per_pool) for pool in pools]
            )
            _train_step(
                model, optimiser, words.spellings, windows[batch], targets, label_noise
            )
    return model


class _SpellingFeatures:
    """Hashed features of a vocabulary: each word's own bucket and its character n-gram buckets."""

    def __init__(self, vocab: pa.StringArray, buckets: int):
        self.wholes = hash_to_bucket(hash_strings(vocab), buckets)
        self.ngrams, self.offsets = hash_character_ngrams(vocab, NGRAM_WIDTHS, buckets)
        length_penalty = np.maximum(np.diff(self.offsets) / _LONG_WORD_LENGTH, 1)
        self.scales = (_NGRAM_SCALE / length_penalty).astype(np.float32)[:, None]

    def vectors(self, embeddings: np.ndarray) -> np.ndarray:
        pooled = sum_segments(
            sum(embeddings.take(ids, axis=0) for ids in self.ngrams), self.offsets
        )
        return np.hstack([embeddings.take(self.wholes, axis=0), self.scales * pooled])

    def counts(self, word_counts: np.ndarray, buckets: int) -> np.ndarray:
        """Return the number of occurrences of each bucket, given the count of each word."""
        char_weights = np.repeat(word_counts, np.diff(self.offsets))
        ngram_counts = sum(
            np.bincount(ids, char_weights, buckets) for ids in self.ngrams
        )
        return np.bincount(self.wholes, word_counts, buckets) + ngram_counts

    def move(self, embeddings: np.ndarray, updates: np.ndarray) -> None:
        """Propagate a gradient step on `vectors` to the underlying embeddings, in place."""
        word_updates, pooled_updates = np.split(updates, 2, axis=1)
        np.add.at(embeddings, self.wholes, word_updates)
        ngram_updates = np.repeat(
            self.scales * pooled_updates, np.diff(self.offsets), axis=0
        )
        for buckets in self.ngrams:
            np.add.at(embeddings, buckets[buckets > 0], ngram_updates[buckets > 0])


def _train_step(
    model: ToxicityModel,
    optimiser: Adam,
    vocab: pa.StringArray,
    windows: np.ndarray,
    targets: np.ndarray,
    label_noise: float,
) -> None:
    """Take one gradient step on the cross-entropy loss of a batch of windows.

    If `label_noise` is nonzero, toxic labels become soft targets, weighted by the model's own
    confidence that the window is toxic.
    """
    unique_codes = np.unique(windows[windows < len(vocab)])
    batch_codes = np.searchsorted(unique_codes, windows.T)
    features = _SpellingFeatures(vocab.take(unique_codes), len(model.embeddings))
    vectors = _stack_with_padding(model.embeddings, features.vectors(model.embeddings))
    forward = ForwardPass(model.weights, vectors[batch_codes])
    if label_noise:
        targets = targets * sigmoid(forward.logits - math.log(label_noise))
    d_weights, d_inputs = forward.gradients(
        (sigmoid(forward.logits) - targets) / len(targets)
    )
    optimiser.step(d_weights)
    d_vectors = np.zeros_like(vectors)
    np.add.at(d_vectors, batch_codes, d_inputs)
    features.move(model.embeddings, -model.settings.embedding_rate * d_vectors[:-1])


def _compute_log_count_ratios(
    words: TokenizedTexts, labels: np.ndarray, buckets: int
) -> np.ndarray:
    """Return a lower confidence bound on each bucket's toxic-to-clean log-count ratio, clipped at 0.

    Each word is counted once per text, and several standard errors are subtracted, so that features
    specific to a single text get no weight.
    """
    doc_freqs = np.zeros((2, len(words.spellings)))
    for codes, label in zip(split_segments(words.codes, words.offsets), labels):
        doc_freqs[label, codes] += 1
    clean_counts, toxic_counts = counts = np.zeros((2, buckets))
    for chunk in slice_by_bytes(words.spellings, _SPELLING_BYTES_PER_BATCH):
        features = _SpellingFeatures(words.spellings[chunk], buckets)
        counts += [
            features.counts(class_freqs, buckets) for class_freqs in doc_freqs[:, chunk]
        ]
    clean_total, toxic_total = doc_freqs.sum(axis=1) + 1
    log_ratio = np.log((toxic_counts + 0.5) / toxic_total) - np.log(
        (clean_counts + 1) / clean_total
    )
    standard_error = np.sqrt(1 / (toxic_counts + 0.5) + 1 / (clean_counts + 4))
    return np.maximum(log_ratio - _CONFIDENCE_Z_SCORE * standard_error, 0) * (
        np.arange(buckets) > 0
    )


def _split_normalized_words(texts: pa.StringArray) -> TokenizedTexts:
    words = TokenizedTexts.split(texts)
    return words.respelled(pc.utf8_lower(pc.utf8_trim(words.spellings, PUNCTUATION)))


def _build_windows(
    words: TokenizedTexts, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row of word codes per window, and each text's row offset.

    A text's last window is aligned to its last word. A text shorter than a window gets a single
    window, padded with the code `len(words.spellings)`.
    """
    max_starts = np.maximum(words.lengths - settings.window_words, 0)
    window_counts = 1 - (-max_starts // settings.stride_words)
    offsets = lengths_to_offsets(window_counts)
    text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    starts = np.minimum(
        positions_in_segment(offsets) * settings.stride_words, max_starts[text_indices]
    )
    positions = (words.offsets[text_indices] + starts)[:, None] + np.arange(
        settings.window_words
    )
    positions[positions >= words.offsets[text_indices + 1, None]] = len(words.codes)
    return np.append(words.codes, len(words.spellings))[positions], offsets


def _stack_with_padding(embeddings: np.ndarray, *vectors: np.ndarray) -> np.ndarray:
    return np.vstack([*vectors, np.zeros(2 * embeddings.shape[1], embeddings.dtype)])
