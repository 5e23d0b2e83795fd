"""Test that verbatim and reparameterised benchmark items are detected without false positives."""

from collections import defaultdict
from itertools import product
from random import Random

import pytest

from tests.llm.corpus import CONFLICTING_COLUMNS, edge_case_rows, random_text
from tests.tables import to_multiset, rows
from tillbook.llm import decontamination
from tillbook.llm.decontamination import (
    MatchRules,
    drop_contaminated,
    find_item_matches,
    flag_contaminated,
    find_matching_windows,
)

# Synthetic questions. Every eight-word window of the first one contains a slot.
QUESTION_TEMPLATE = (
    "{a} walks {x} {unit} to school and {b} walks {y} {unit} to the station."
    " How much farther does {c} walk than {d} in {z} days?"
)
ORIGINAL_PARAMS = dict(
    a="Tom", b="Ann", c="Tom", d="Ann", x=5, y=3, z="four", unit="km"
)
ALTERNATE_PARAMS = dict(
    a="Yuki", b="Émile", c="Yuki", d="Émile", x=12.5, y=7, z=9, unit="miles"
)
PASSAGE = random_text(Random(1), 40)
BENCHMARK_ITEMS = [
    (1, QUESTION_TEMPLATE.format(**ORIGINAL_PARAMS)),
    (3, PASSAGE),
    (2, PASSAGE),
    (4, "name the largest icy moon"),
    (5, "ba de"),
    (6, None),
    (None, "what is 17 + 25 + 31 + 40 + 2 = ?"),
]


@pytest.mark.parametrize("filter_bits", [64, decontamination.MAX_FILTER_BITS])
def test_detects_items_regardless_of_filter_saturation(
    make_table, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    cases = [
        (QUESTION_TEMPLATE.format(**ORIGINAL_PARAMS), (1, False)),
        (
            QUESTION_TEMPLATE.format(**ORIGINAL_PARAMS).upper().replace(" ", "\n"),
            (1, False),
        ),
        (QUESTION_TEMPLATE.format(**ALTERNATE_PARAMS), (1, True)),
        (QUESTION_TEMPLATE.format(**ALTERNATE_PARAMS | {"c": "Zoe"}), None),
        (
            QUESTION_TEMPLATE.format(**ALTERNATE_PARAMS | {"b": "Yuki", "d": "Yuki"}),
            None,
        ),
        (" ".join(PASSAGE.split()[5:20]), (2, False)),
        (" ".join(PASSAGE.split()[5:15]), None),
        ("Name the largest icy moon.", (4, False)),
        ("ba de", None),
        ("what is 17 + 25 + 31 + 40 + 2 = ?", (None, False)),
        (" ".join(map(str, range(40))), None),
    ]
    rng = Random(2)
    docs = list(
        enumerate(
            f"{random_text(rng, 50)} {text} {random_text(rng, 9)}" for text, _ in cases
        )
    )
    flagged_df = flag_contaminated(
        make_table(docs + edge_case_rows(2000)),
        make_table(BENCHMARK_ITEMS, "benchmark"),
    )
    actual = rows(flagged_df, "doc_id", "contaminated", "item_id", "reparameterised")
    assert len(actual) == len(docs + edge_case_rows(1))
    assert [row for row in actual if row[1]] == [
        (n, True, *expected) for n, (_, expected) in enumerate(cases) if expected
    ]


def test_drops_each_row_based_on_its_own_full_text(make_table):
    clean_rows = edge_case_rows(10)
    leaked_rows = [
        (9004, PASSAGE),
        (None, PASSAGE),
        (1, f"{random_text(Random(3), 50_000)} {PASSAGE}"),
    ]
    result_df = drop_contaminated(
        make_table(clean_rows + leaked_rows + leaked_rows),
        make_table(BENCHMARK_ITEMS, "benchmark"),
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        (*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in clean_rows
    )


def test_common_phrase_yields_no_candidate_pairs_but_counts_towards_coverage(
    make_table,
):
    rng = Random(4)
    common_phrase = "which of the following statements is true of the given"
    items = [
        (n, f"{common_phrase} topic{n} {random_text(rng, 20)}") for n in range(100)
    ]
    docs = [
        (n, f"{random_text(rng, 20)} {common_phrase} {random_text(rng, 20)}")
        for n in range(100)
    ]
    docs.append((None, " ".join(items[7][1].split()[:13])))
    tables = make_table(docs), make_table(items, "benchmark")
    assert (
        rows(find_matching_windows(*tables, MatchRules()), "doc_id", "item_id")
        == [(None, 7)] * 6
    )
    assert rows(find_item_matches(*tables), "doc_id", "item_id", "coverage") == [
        (None, 7, 13 / 31)
    ]


def test_detection_of_items_with_shared_phrases_matches_brute_force(make_table):
    rng = Random(5)
    phrases = [random_text(rng, rng.randint(4, 11)) for _ in range(9)]
    items, docs = (
        [
            (n, " ".join(rng.choices(phrases, k=rng.randint(2, 4))) + f" {suffix}{n}")
            for n in ids
        ]
        for suffix, ids in (("item", range(40)), ("text", range(60)))
    )
    expected = []
    for doc_id, text in docs:
        for item_id, item in items:
            words = item.split()
            ngrams = (
                " ".join(words[start : start + 8]) for start in range(len(words) - 7)
            )
            starts = [
                start
                for start, ngram in enumerate(ngrams)
                if f" {ngram} " in f" {text} "
            ]
            n_covered = len({start + offset for start in starts for offset in range(8)})
            if n_covered >= 13 or n_covered / len(words) >= 0.6:
                expected.append((doc_id, item_id, n_covered / len(words)))
    matches_df = find_item_matches(make_table(docs), make_table(items, "benchmark"))
    assert len(expected) > 50
    assert to_multiset(
        rows(matches_df, "doc_id", "item_id", "coverage")
    ) == to_multiset(expected)


def test_detects_unspaced_slot_dense_and_very_short_items(make_table):
    runners_template = (
        "{} ran {} km, {} ran {} km and {} ran {} km in {} hours. Who ran farthest?"
    )
    train_template = "A train travels at {} for {} hours. How far does it go for {}?"
    chinese_template = "小明有{}个苹果，吃了{}个，还剩几个？"
    numbers = " ".join(map(str, range(100, 120)))
    items = [
        (1, runners_template.format("Tom", 5, "Ann", 3, "Bob", 4, 2)),
        (2, train_template.format("60 km/h", 3, "$ 9")),
        (3, chinese_template.format(5, 2)),
        (4, "Define entropy."),
        (5, f"find the mean: {numbers}"),
    ]
    cases = [
        (runners_template.format("Eve", 9, "Raj", 7, "Ida", 8, 6), 1),
        (train_template.format("80km/h", 4, "€12"), 2),
        (f"今天的作业：{chinese_template.format(5, 2)}请回答。", 3),
        (f"今天的作业：{chinese_template.format(12, 7)}请回答。", 3),
        ("Exercises\n define ENTROPY \nAnswers", 4),
        ("We define entropy below.", None),
        (" ".join(map(str, range(200, 700))), None),
        (f"so {numbers}", 5),
    ]
    docs_df = make_table(list(enumerate(text for text, _ in cases)))
    flagged_df = flag_contaminated(docs_df, make_table(items, "benchmark"))
    assert rows(flagged_df, "doc_id", "item_id") == list(
        enumerate(item_id for _, item_id in cases)
    )


def test_template_and_slot_matching_agrees_with_brute_force(make_table):
    slots = {
        "number": "1 2 3 4".split(),
        "name": "Tom Ann Bob".split(),
        "unit": ["km", "kg"],
    }
    slot_types = {value: name for name, values in slots.items() for value in values}

    def count_covered_words(item, text):
        windows_by_offset = defaultdict(list)
        covered_positions = set()
        for i, j in product(range(len(item) - 7), range(len(text) - 7)):
            pairs = list(zip(item[i : i + 8], text[j : j + 8]))
            if all(slot_types.get(a, a) == slot_types.get(b, b) for a, b in pairs):
                windows_by_offset[j - i].append(dict(enumerate(pairs, i)))
        for windows in windows_by_offset.values():
            alignment = {
                position: pair
                for window in windows
                for position, pair in window.items()
            }
            bindings = {(a, b) for a, b in alignment.values() if a in slot_types}
            names = [b for a, b in bindings if slot_types[a] == "name"]
            is_valid = len(dict(bindings)) == len(bindings) and len(set(names)) == len(
                names
            )
            is_valid &= sum(a not in slot_types for a, _ in alignment.values()) >= 3
            covered_positions.update(
                *(w for w in windows if is_valid or all(a == b for a, b in w.values()))
            )
        return len(covered_positions)

    def perturb(item):
        substitutions = {
            a: b
            for values in slots.values()
            for a, b in zip(values, rng.sample(values, 2))
        }
        words = (
            [substitutions.get(word, word) for word in item]
            if rng.random() < 0.8
            else list(item)
        )
        position = rng.randrange(len(words))
        words[position] = rng.choice(
            slots.get(slot_types.get(words[position]), [words[position], "other"])
        )
        return random_text(rng, rng.randint(1, 4)).split() + words[rng.randrange(4) :]

    rng = Random(6)
    word_pools = [
        ["ba", "de", "ki"] * 5 + [*slot_types],
        ["ba", "de", *slot_types],
        ["ba", *slots["number"] * 2],
    ]
    items = [
        rng.choices(rng.choice(word_pools), k=rng.randint(9, 24)) for _ in range(24)
    ]
    docs = [perturb(rng.choice(items)) + perturb(rng.choice(items)) for _ in range(80)]
    expected = [
        (doc_id, item_id, n_covered / len(item))
        for (doc_id, text), (item_id, item) in product(
            enumerate(docs), enumerate(items)
        )
        if (n_covered := count_covered_words(item, text)) >= 13
        or n_covered / len(item) >= 0.6
    ]
    docs, items = (list(enumerate(map(" ".join, texts))) for texts in (docs, items))
    matches_df = find_item_matches(make_table(docs), make_table(items, "benchmark"))
    assert 30 < len(expected) < 130
    assert to_multiset(
        rows(matches_df, "doc_id", "item_id", "coverage")
    ) == to_multiset(expected)


def test_breaks_ties_by_lowest_item_id_and_overwrites_existing_columns(make_table):
    other_passage = random_text(Random(7), 40)
    docs_df = make_table([(1, f"{PASSAGE} {other_passage}")])
    docs_df = docs_df.withColumns({"item_id": docs_df.line, "coverage": docs_df.line})
    flagged_df = flag_contaminated(
        docs_df, make_table([(8, PASSAGE), (7, other_passage)], "benchmark")
    )
    assert rows(flagged_df, "n_items", "item_id", "coverage") == [(2, 7, 1.0)]


def test_empty_benchmark_keeps_all_rows(make_table):
    assert (
        drop_contaminated(
            make_table([(1, PASSAGE)]), make_table([], "benchmark")
        ).count()
        == 1
    )
