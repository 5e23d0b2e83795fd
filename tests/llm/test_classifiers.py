"""Test that the toxicity and quality models train only on their training folds and score full texts."""

import zlib
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    add_insults,
    ngram_hashes,
    edge_case_rows,
    random_text,
    combine_hashes,
    lookup_embedding,
    word_hash,
    words_of,
)
from tests.tables import rows
from tillbook.llm import queries
from tillbook.llm.gru import ForwardPass, Weights
from tillbook.llm.labelled import SampleLimits, sample_labelled
from tillbook.llm.quality_model import (
    QualityModel,
    QualitySettings,
    fit_quality,
    score_quality,
)
from tillbook.llm.toxicity import (
    ToxicityModel,
    ToxicitySettings,
    fit_toxicity,
    score_toxicity,
)


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def corrupt_text(rng, text):
    """Apply one of three randomly chosen corruptions to every word of the text."""
    corrupt_word = rng.choice(
        [lambda w: f"{w.upper()}!!", lambda w: f"{w} |", lambda w: f"{w} " * 4]
    )
    return " ".join(map(corrupt_word, text.split()))


def test_gru_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = Weights(
        *(rng.normal(0, 0.5, param.shape) for param in Weights.initial(3, 2, rng))
    )
    inputs = rng.normal(size=(4, 2, 3))
    d_logits = rng.normal(size=2)
    d_weights, d_inputs = ForwardPass(weights, inputs).gradients(d_logits)
    for param, gradient in zip((*weights, inputs), (*d_weights, d_inputs), strict=True):
        for index in np.ndindex(param.shape):
            losses = []
            for step in (1e-6, -2e-6):
                param[index] += step
                losses.append(ForwardPass(weights, inputs).logits @ d_logits)
            param[index] += 1e-6
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_toxicity_scores_match_sliding_window_reference(make_table):
    rng = np.random.default_rng(4)
    settings = ToxicitySettings(window_words=5, stride_words=3)
    embeddings = np.vstack([np.zeros(3), rng.normal(size=(499, 3))])
    weights = Weights(
        *(rng.normal(0, 0.7, param.shape) for param in Weights.initial(6, 2, rng))
    )

    def sigmoid(value):
        return 1 / (1 + np.exp(-value))

    def embed_word(word):
        ngram_sum = sum(
            (lookup_embedding(embeddings, h) for h in ngram_hashes(word, (4, 5, 6))),
            np.zeros(3),
        )
        scale = 0.25 / max((len(word) + 2) / 20, 1)
        return np.concatenate(
            [lookup_embedding(embeddings, word_hash(word)), scale * ngram_sum]
        )

    def run_gru(inputs, direction):
        state = np.zeros(2)
        for x in inputs:
            input_proj = np.split(
                weights.input[direction] @ x + weights.gate_bias[direction, :, 0], 3
            )
            hidden_proj = np.split(weights.recurrent[direction] @ state, 3)
            reset = sigmoid(input_proj[0] + hidden_proj[0])
            update = sigmoid(input_proj[1] + hidden_proj[1])
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield state

    def score_window(window):
        inputs = [*map(embed_word, window), *[np.zeros(6)] * (5 - len(window))]
        hidden_states = np.hstack(
            [list(run_gru(inputs, 0)), list(run_gru(inputs[::-1], 1))[::-1]]
        )
        attention = np.exp(hidden_states @ weights.attention)
        pooled = attention / attention.sum() @ hidden_states
        return sigmoid(pooled @ weights.output + weights.output_bias[0])

    def score_text(text):
        words = [word.strip("!,").lower() for word in words_of(text)]
        starts = {*range(0, len(words) - 5, 3), max(len(words) - 5, 0)}
        return (
            max(score_window(words[start : start + 5]) for start in starts)
            if words
            else 0
        )

    texts = [random_text(Random(n), n) for n in (*range(14), 1700)] + [
        f"A, Ünï! {'long' * 9}",
        None,
    ]
    model = ToxicityModel(settings, embeddings, weights)
    actual = rows(
        score_toxicity(make_table([*enumerate(texts)]), model), "doc_id", "score"
    )
    assert [score for _, score in actual] == pytest.approx([*map(score_text, texts)])


def test_detects_toxicity_in_held_out_texts_and_at_end_of_long_text(spark, make_corpus):
    rng = Random(2)
    texts = [random_text(rng, 80) for _ in range(240)]
    docs = [
        (n, add_insults(rng, text) if n % 4 == 0 else text)
        for n, text in enumerate(texts)
    ]
    docs.append(
        (1000, f"{random_text(rng, 20_000)} {add_insults(rng, random_text(rng, 20))}")
    )
    # Flip the held-out labels so that any leakage into training is detectable.
    labels = [
        (n, None, int((n % 4 == 0) != (assign_fold(n, 3) == 1))) for n in range(240)
    ]
    labels += [(None, 1, 1), (9000, 1, 1), (9003, None, None), (77_777, 1, 1)]
    scored_df = queries.toxicity_scores(
        spark, make_corpus(documents=docs + edge_case_rows(), labels=labels)
    )
    actual = scored_df.collect()
    assert len(actual) == len(docs + edge_case_rows(1))
    assert {row.doc_id for row in actual if row.predicted} == {*range(0, 240, 4), 1000}
    assert {row.score for row in actual if row.doc_id in (9000, 9001, 9002)} == {0}
    for row in actual:
        assert 0 <= row.score <= 1
        assert row.held_out == (
            row.doc_id is not None and assign_fold(row.doc_id, 3) == 1
        )


def test_single_class_labels_yield_smoothed_prior():
    model = fit_toxicity(pa.array(["ba de", "ki lo"]), np.array([0, 0]))
    assert model.scores(pa.array(["ba", "other words", "..."])) == pytest.approx(
        [0.25, 0.25, 0]
    )


def test_classifies_quality_of_held_out_texts(spark, make_corpus):
    rng = Random(3)
    texts = [random_text(rng, 60) for _ in range(200)]
    docs = [
        (n, text if n % 4 else corrupt_text(rng, text)) for n, text in enumerate(texts)
    ]
    docs.append(
        (1000, f"{random_text(rng, 300)} {corrupt_text(rng, random_text(rng, 20_000))}")
    )
    # Flip the held-out labels so that any leakage into training is detectable.
    labels = [(n, int((n % 4 != 0) != (assign_fold(n, 5) == 0))) for n in range(200)]
    labels += [(None, 0), (9000, 0), (9002, 1), (9003, None)]
    scored_df = queries.quality_scores(
        spark, make_corpus(documents=docs + edge_case_rows(), labels=labels)
    )
    actual = scored_df.collect()
    assert len(actual) == len(docs + edge_case_rows(1)) and all(
        0 <= row.score <= 1 for row in actual
    )
    rejected_ids = {row.doc_id for row in actual if not row.predicted}
    assert rejected_ids == {*range(0, 200, 4), 1000, 9000, 9001, 9002}


def test_quality_scores_match_feature_averaging_reference(make_table):
    rng = np.random.default_rng(5)
    embeddings = np.vstack([np.zeros(4), rng.normal(size=(499, 4))])
    model = QualityModel(embeddings, rng.normal(size=(4, 2)), rng.normal(size=2))

    def score_text(text):
        words, features = words_of(text), []
        for word in words:
            features.append((1, lookup_embedding(embeddings, word_hash(word))))
            features += [
                (0.25, lookup_embedding(embeddings, h))
                for h in ngram_hashes(word, (2, 3, 4))
            ]
        for a, b in pairwise(words):
            bigram_embedding = lookup_embedding(
                embeddings, combine_hashes([word_hash(a), word_hash(b)])
            )
            features.append((1, embeddings[1] if a == b else bigram_embedding))
        if not features:
            return 0
        feature_weights, vectors = zip(*features)
        exp_logits = np.exp(
            np.average(vectors, axis=0, weights=feature_weights) @ model.output
            + model.bias
        )
        return exp_logits[1] / exp_logits.sum()

    texts = ["ba ba ba de", "a", *(row[1] for row in edge_case_rows(500))]
    actual = rows(
        score_quality(make_table([*enumerate(texts)]), model), "doc_id", "score"
    )
    assert [score for _, score in actual] == pytest.approx([*map(score_text, texts)])


def test_quality_score_is_independent_of_adjacent_rows(make_table):
    texts = pa.array(["ba de ki", "ba ba ba"])
    labels = np.array([1, 0])
    model = fit_quality(texts, labels, QualitySettings(steps=9))
    scored_df = score_quality(make_table([(n, "ba de ba") for n in range(7)]), model)
    assert len(set(rows(scored_df, "score"))) == 1


def test_sample_respects_limits_regardless_of_partitioning(spark, make_table):
    docs_df = make_table(
        [(n, f"{n:010}" if n < 40 else "long " * 50) for n in range(50)]
    )
    labels_df = spark.range(60).selectExpr("id AS doc_id", "int(id % 2) AS label")
    limits = SampleLimits(rows=12, text_bytes=55)
    texts, sampled_labels = sample_labelled(docs_df, labels_df, limits)
    assert np.bincount(sampled_labels).tolist() == [5, 5]
    assert [int(text) % 2 for text in texts.to_pylist()] == sampled_labels.tolist()
    assert (
        sample_labelled(docs_df.repartition(2), labels_df.coalesce(1), limits)[0]
        == texts
    )
