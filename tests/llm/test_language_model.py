"""Test that hidden Markov model inference is exact and that scores use exact corpus-wide counts."""

import math
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.llm.corpus import (
    ascii_lower,
    edge_case_rows,
    random_text,
    word_hash,
    words_of,
)
from tests.tables import rows
from tillbook.llm import hmm, language_model
from tillbook.llm.language_model import LanguageModelSettings, score_corpus
from tillbook.llm.words import lengths_to_offsets

HELD_OUT = "doc_id % 5 = 0"


def random_model(n_states, n_symbols):
    rng = np.random.default_rng(1)
    shapes = [(n_states, None), (n_states, n_states), (n_symbols, n_states)]
    return hmm.HiddenMarkovModel(
        *(rng.dirichlet(np.ones(width), size) for width, size in shapes)
    )


def brute_force_expected_counts(model, sequence):
    """Compute a sequence's probability and expected counts by enumerating all state paths."""
    n_states, n_symbols = model.emissions.shape
    total_prob = 0.0
    counts = np.zeros((n_states, 1 + n_states + n_symbols))
    for path in product(range(n_states), repeat=len(sequence)):
        transition_prob = model.transitions[path[:-1], path[1:]].prod()
        path_prob = (
            model.start[path[0]]
            * transition_prob
            * model.emissions[path, sequence].prod()
        )
        total_prob += path_prob
        counts[path[0], 0] += path_prob
        np.add.at(
            counts, (list(path[:-1]), [1 + state for state in path[1:]]), path_prob
        )
        np.add.at(counts, (path, 1 + n_states + sequence), path_prob)
    return total_prob, counts / total_prob


@pytest.mark.parametrize("segment_length", [1, 2, 3, 512])
def test_forward_backward_matches_brute_force(monkeypatch, segment_length):
    monkeypatch.setattr(hmm, "SEGMENT_LENGTH", segment_length)
    model = random_model(3, 4)
    rng = np.random.default_rng(2)
    sequences = [rng.integers(4, size=length) for length in (7, 1, 3, 6, 2)]
    packed_sequences = np.concatenate(sequences), lengths_to_offsets(
        list(map(len, sequences))
    )
    probabilities, counts = zip(
        *(brute_force_expected_counts(model, sequence) for sequence in sequences)
    )
    assert model.log10_likelihoods(*packed_sequences) == pytest.approx(
        np.log10(probabilities)
    )
    assert model.expected_counts(*packed_sequences) == pytest.approx(sum(counts))


def test_long_sequence_does_not_underflow():
    model = random_model(4, 3000)
    sequence = np.random.default_rng(3).integers(3000, size=5000)
    state_probs, expected = model.start, 0.0
    for symbol in sequence:
        joint_probs = state_probs * model.emissions[:, symbol]
        expected += math.log10(joint_probs.sum())
        state_probs = joint_probs / joint_probs.sum() @ model.transitions
    assert model.log10_likelihoods(
        sequence, lengths_to_offsets([5000])
    ) == pytest.approx([expected])


@pytest.mark.parametrize("held_out", [HELD_OUT, "true"])
def test_counts_and_base_scores_match_brute_force_with_small_in_memory_vocabulary(
    make_table, held_out
):
    rng = Random(4)
    docs = [(n, random_text(rng, 40).title()) for n in range(30)] + edge_case_rows(3000)
    tokenized_docs = [[*words_of(ascii_lower(row[1])), None] for row in docs]
    train_mask = [
        held_out != "true" and (row[0] is None or row[0] % 5 != 0) for row in docs
    ]
    counts = Counter(
        token
        for tokens, is_train in zip(tokenized_docs, train_mask)
        if is_train
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            not is_train,
        )
        + (sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),)
        for tokens, is_train in zip(tokenized_docs, train_mask)
    ]
    settings = LanguageModelSettings(iterations=1, common_words=8, held_words=40)
    scored_df = score_corpus(make_table(docs), expr(held_out), settings)
    actual = rows(
        scored_df,
        "n_tokens",
        "n_known",
        "train_tokens",
        "held_out",
        "base_score",
        "score",
    )
    assert [row[:-1] for row in actual] == [
        pytest.approx(row) for row in sorted(expected)
    ]
    assert all(-math.inf < row[-1] < 0 for row in actual)


def test_scores_match_reference_forward_pass_for_any_in_memory_vocabulary_size(
    make_table,
):
    rng = Random(6)
    texts = [random_text(rng, n) for n in range(60)]
    counts = Counter(
        word for n, text in enumerate(texts) if n % 5 for word in text.split()
    )
    common_words = sorted(counts, key=lambda word: (-counts[word], word))[:64]
    counts[None] = 48
    model = random_model(3, language_model.END_SYMBOL + 1 + len(common_words))

    def to_symbol(token):
        if token is None or token in common_words:
            return language_model.END_SYMBOL + [None, *common_words].index(token)
        return word_hash(token[-3:]) % language_model.SUFFIX_BUCKETS

    # Each suffix bucket also reserves smoothing mass for out-of-vocabulary words.
    symbol_totals = 0.1 * (
        np.arange(model.emissions.shape[1]) < language_model.SUFFIX_BUCKETS
    )
    np.add.at(
        symbol_totals, list(map(to_symbol, counts)), np.add(list(counts.values()), 0.1)
    )

    def score_text(text):
        forward_probs = model.start
        for token in [*text.split(), None]:
            prob_given_symbol = (counts[token] + 0.1) / symbol_totals[to_symbol(token)]
            forward_probs = (
                forward_probs
                * model.emissions[:, to_symbol(token)]
                * prob_given_symbol
                @ model.transitions
            )
        return math.log10(forward_probs.sum())

    docs_df = make_table([*enumerate(texts)]).select("doc_id", "text")
    for held_words in (1, 64, 10**6):
        settings = LanguageModelSettings(common_words=64, held_words=held_words)
        vocabulary = language_model.count_words(
            docs_df.filter(f"NOT {HELD_OUT}"), settings
        )
        scored_df = language_model.score(
            language_model.encode(docs_df, vocabulary), vocabulary, model
        )
        actual = [score for _, score in rows(scored_df, "doc_id", "score")]
        assert actual == pytest.approx([*map(score_text, texts)])


def test_training_separates_languages_regardless_of_partitioning(make_table):
    rng = Random(5)
    languages = (["ba", "de", "ki"], ["xo", "yu", "wi"])
    docs_df = make_table(
        [(n, random_text(rng, 300, languages[n % 2])) for n in range(200)]
    )
    docs_df = docs_df.select("doc_id", "text")
    settings = LanguageModelSettings(states=4, iterations=4)
    vocabulary = language_model.count_words(docs_df.filter(f"NOT {HELD_OUT}"), settings)
    encoded_df = language_model.encode(docs_df, vocabulary)
    train_df = encoded_df.filter(f"NOT {HELD_OUT}")
    multi_partition_model = language_model.train(train_df, vocabulary, settings)
    single_partition_model = language_model.train(
        train_df.coalesce(1), vocabulary, settings
    )
    assert multi_partition_model.emissions == pytest.approx(
        single_partition_model.emissions
    )
    for row in language_model.score(
        encoded_df.filter(HELD_OUT), vocabulary, multi_partition_model
    ).collect():
        assert 0.2 < (row.score - row.base_score) / row.n_tokens < math.log10(2) + 0.01
