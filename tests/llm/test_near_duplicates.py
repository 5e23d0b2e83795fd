"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import ascii_lower, edge_case_rows, random_text, words_of
from tests.tables import to_multiset, rows
from tillbook.llm import near_duplicates
from tillbook.llm.minhash import Similarity, compute_signatures
from tillbook.llm.near_duplicates import drop_near_duplicates, group_near_duplicates


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] += rng.choice("xyz")
    return " ".join(words)


def brute_force_components(docs, shingle_words):
    shingle_sets = []
    for row in docs:
        words = words_of(ascii_lower(row[1]))
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_words]) for start in starts}
        )
    components = [{index} for index in range(len(docs))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and b and 180 * len(a & b) >= 80 * (len(a) + len(b)):
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    for row, shingles, component in zip(docs, shingle_sets, components):
        component_id = min(
            (docs[m][0] for m in component if docs[m][0] is not None), default=None
        )
        yield row[0], len(shingles), component_id, component_id == row[0]


def make_edge_case_corpus():
    """Generate near-threshold variants, a chain of edits, a shared passage and exact duplicates."""
    rng = Random(1)
    texts = [
        apply_random_edits(rng, base, rng.randrange(1, 6))
        for base in [random_text(rng, 100)] * 120
    ]
    texts.append(random_text(rng, 120))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    passage = random_text(rng, 60)
    texts += [f"{passage} {random_text(rng, rng.randrange(4, 25))}" for _ in range(60)]
    texts += [random_text(rng, 50)] * 100
    texts += ["a b c d e f g h", "a b c d e f g", "A  b", "a\nB", "a b c", "É", "é"]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, passage), *edge_case_rows(5000)]


@pytest.mark.parametrize(
    ("similarity", "first_centres"),
    [
        (Similarity(4), near_duplicates.FIRST_CENTRES),
        (Similarity(4, bands=12, band_rows=1), 1),
    ],
)
def test_groups_match_brute_force(make_table, monkeypatch, similarity, first_centres):
    monkeypatch.setattr(near_duplicates, "FIRST_CENTRES", first_centres)
    monkeypatch.setattr(near_duplicates, "TILE_ROWS", 4 * first_centres)
    docs = make_edge_case_corpus()
    result_df = group_near_duplicates(make_table(docs), similarity).drop("text_hash")
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force_components(docs, similarity.shingle_words)
    )


def make_templated_texts(n_texts, n_fields):
    """Return texts generated from a 300-word template, and their expected component IDs.

    Each field takes one of four values and appears in four shingles, so two texts meet the
    similarity threshold if at most eight fields differ.
    """
    values = np.random.default_rng(4).integers(
        4, size=(n_texts, n_fields), dtype=np.int8
    )
    template = [f"w{position}" for position in range(300)]
    template[10 : 10 + 14 * n_fields : 14] = ["{}"] * n_fields
    component_ids = np.full(n_texts, -1)
    for root in range(n_texts):
        queue = [root] if component_ids[root] < 0 else []
        for node in queue:
            neighbors = np.flatnonzero(
                ((values != values[node]).sum(axis=1) <= 8) & (component_ids < 0)
            )
            component_ids[neighbors] = root
            queue += neighbors.tolist()
    return [" ".join(template).format(*row) for row in values], component_ids.tolist()


@pytest.mark.parametrize(
    ("count", "fields", "share_of_pairs"), [(500, 20, 4), (5000, 17, 0.1)]
)
def test_groups_templated_texts_exactly_with_bounded_comparisons(
    make_table, monkeypatch, count, fields, share_of_pairs
):
    pair_dfs = []
    original_fn = near_duplicates.meetings
    monkeypatch.setattr(
        near_duplicates,
        "meetings",
        lambda df: pair_dfs.append(original_fn(df)) or pair_dfs[-1],
    )
    texts, component_ids = make_templated_texts(count, fields)
    result_df = group_near_duplicates(make_table(list(enumerate(texts))), Similarity(4))
    assert rows(result_df, "doc_id", "component_id") == list(enumerate(component_ids))
    assert (
        0
        < sum(pairs_df.count() for pairs_df in pair_dfs)
        < share_of_pairs * count * (count - 1) / 2
    )


def test_keeps_one_row_per_group_and_preserves_columns(make_table):
    rng = Random(2)
    text = random_text(rng, 200)
    docs = [
        (7, text),
        (3, apply_random_edits(rng, text, 1)),
        (None, text),
        (5, ""),
        (6, None),
        (8, "alone"),
    ]
    docs_df = make_table([*docs, docs[1], docs[3]])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id") == [(3,), (5,), (5,), (6,), (8,)]


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_signatures_estimate_jaccard_similarity(size):
    rng, match_rates = np.random.default_rng(3), []
    for union in rng.integers(2**64, size=(40, size), dtype=np.uint64):
        a, b = compute_signatures(
            [np.sort(union[: size * 4 // 5]), np.sort(union[size // 5 :])], 240
        )
        assert set(a) <= set(union)
        match_rates.append((a == b).mean())
    assert np.mean(match_rates) == pytest.approx(0.6, abs=0.03)
