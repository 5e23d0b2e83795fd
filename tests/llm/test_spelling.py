"""Test spelling-variant grouping and close-vector search against an all-pairs comparison."""

from collections import Counter
from itertools import combinations, permutations
from os.path import commonprefix
from random import Random

import pytest

from tests.llm.corpus import edge_case_rows, random_text
from tests.tables import to_multiset, rows
from tillbook.llm.part_enum import PartEnum, find_candidate_pairs, find_close_pairs
from tillbook.llm.spelling import (
    VariantSettings,
    group_spelling_variants,
    index_words,
    find_similar_word_pairs,
    extract_word_occurrences,
)


def is_within_one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    prefix_len = len(commonprefix([a, b]))
    return a[prefix_len + (len(a) == len(b)) :] == b[prefix_len + 1 :]


def brute_force_corrections(occurrences, min_letters=5, min_count=3):
    counts = {
        w: c
        for w, c in Counter(occurrences).items()
        if c >= min_count and len(w) >= min_letters
    }
    neighbors = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(
            neighbors[word], key=lambda other: (-counts[other], other), default=None
        )
        for word in counts
    }
    corrections = {
        word: other
        for word, other in top_neighbor.items()
        if other and counts[other] >= 2 * counts[word]
    }
    for word in counts:
        root = word
        while root in corrections:
            root = corrections[root]
        yield word, corrections.get(word), root, counts[word], len(
            neighbors[word]
        ), counts.get(corrections.get(word))


def test_extracts_latin_words_and_lowercases_only_ascii(make_table):
    docs = [
        (1, "Café ÉTÉ×x,a1b_ŝo 漢字"),
        (None, "Ab"),
        (None, "Ab"),
        (2, None),
        (3, ""),
    ]
    expected_words = ["a", "b", "café", "o", "ÉtÉ×x"]
    assert rows(extract_word_occurrences(make_table(docs))) == [(None, "ab")] * 2 + [
        (1, w) for w in expected_words
    ]


def test_groups_match_brute_force(make_table, many_partitions):
    rng = Random(1)
    words = ["".join(rng.choices("abé", k=rng.randint(4, 7))) for _ in range(700)]
    words = [word for word in words for _ in range(rng.choice([1, 3, 3, 4, 6, 12, 30]))]
    words += [f"chain{'s' * size}" for size in range(7) for _ in range(3 << size)]
    long_word = random_text(rng, 50_000).replace(" ", "")
    words += [long_word] * 6 + [
        long_word[:70_000] + long_word[70_001:],
        f"{long_word[:-1]}q",
        f"{long_word}qq",
    ] * 3
    words += ["x" * 20_000, "x" * 19_999] * 3
    docs_df = make_table([*enumerate(words), *edge_case_rows(300)])
    occurrences_df = extract_word_occurrences(docs_df)
    expected = to_multiset(
        brute_force_corrections(row.word for row in occurrences_df.collect())
    )
    assert ("chain", "chains", "chainssssss", 3, 1, 6) in expected
    assert (
        to_multiset(
            group_spelling_variants(
                occurrences_df.withColumn("n", docs_df.doc_id)
            ).collect()
        )
        == expected
    )


def test_groups_words_of_any_script_and_length(spark):
    words = ["a", "b", "ab", "ab", "漢字", "漢字", "漢", "漢😀", "\x00", "\x00\x00"]
    occurrences_df = spark.createDataFrame(
        [(word,) for word in [*words, None, ""]], "word string"
    )
    result_df = group_spelling_variants(
        occurrences_df, VariantSettings(min_letters=1, min_count=1)
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force_corrections(words, 1, 1)
    )


@pytest.mark.parametrize("scheme", [PartEnum(), PartEnum(2, 3), PartEnum(3, 1)])
def test_close_pairs_match_brute_force(spark, scheme):
    rng = Random(2)
    sets = list(
        {frozenset(rng.sample(range(14), rng.randrange(6))) for _ in range(300)}
    )
    vectors_df = spark.createDataFrame(
        enumerate(map(sorted, sets)), "vector long, ones array<long>"
    )
    assert rows(find_close_pairs(vectors_df, scheme)) == [
        (i, j, sorted(a - b), sorted(b - a))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if len(a ^ b) <= 2
    ]


def test_anagrams_share_a_vector_and_are_not_paired_with_each_other(spark):
    spellings = [
        ("".join(letters), 1)
        for word in ("abcdefg", "abcdefh")
        for letters in permutations(word)
    ]
    words_df = index_words(spark.createDataFrame(spellings, "word string, n long"))
    assert (
        find_candidate_pairs(
            words_df.select("vector", "ones").distinct(), PartEnum()
        ).count()
        == 1
    )
    assert find_similar_word_pairs(words_df).count() == len(spellings) // 2


def test_empty_input_returns_no_groups(make_table):
    groups_df = group_spelling_variants(extract_word_occurrences(make_table([])))
    assert groups_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert groups_df.isEmpty()
