"""Test boilerplate removal and quality rules against brute-force line and word counts."""

import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, expr

from tests.llm.corpus import CONFLICTING_COLUMNS, edge_case_rows, random_text, words_of
from tests.tables import to_multiset, rows
from tillbook.llm.boilerplate import (
    BoilerplateRules,
    remove_boilerplate,
    find_boilerplate_lines,
)
from tillbook.llm.quality_rules import METRIC_COLUMNS, apply_quality_rules


def reference_text_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def make_boilerplate_corpus(rng):
    """Generate documents across 12 sites with common, rare and unique lines, plus edge cases."""
    line_pool = [random_text(rng, rng.choice([1, 2, 6, 12])) for _ in range(150)]
    weights = [1 / rank for rank in range(1, 151)]
    templates = ["{}", "{}", " {}\r", "{} 7", "{}\t 42", "{} A", "{} a", ""]

    def make_text():
        lines = [
            rng.choice(templates).format(line)
            for line in rng.choices(line_pool, weights, k=5)
        ]
        return "\n".join([*lines, random_text(rng, rng.randrange(12))])

    docs = [
        (n, make_text(), rng.choice([*"aaaaaabcdefghijk", None])) for n in range(400)
    ]
    return docs + docs[:20] + edge_case_rows(300)


def test_boilerplate_removal_matches_brute_force(make_table):
    docs = make_boilerplate_corpus(Random(3))
    sites_by_line = defaultdict(set)
    for _, text, site in docs:
        for line in filter(words_of, (text or "").split("\n")):
            sites_by_line[line.strip()].add(site)

    def clean_text(text):
        return text and "\n".join(
            line for line in text.split("\n") if len(sites_by_line[line.strip()]) < 5
        )

    assert {4, 5, 12} <= set(map(len, sites_by_line.values()))
    result_df = remove_boilerplate(make_table(docs), col("source"))
    assert to_multiset(rows(result_df, "doc_id", "text")) == to_multiset(
        (row[0], clean_text(row[1])) for row in docs
    )


def test_quality_flags_match_brute_force(make_table):
    def get_line_keys(row):
        normalized = re.sub("[0-9]+", "0", (row[1] or "").lower())
        return [
            (row[2], *words) for words in map(words_of, normalized.split("\n")) if words
        ]

    docs = make_boilerplate_corpus(Random(4))
    docs_by_key = defaultdict(set)
    for row in docs:
        for key in get_line_keys(row):
            docs_by_key[key].add(row)

    def expected_flags(row):
        n_words, *_, n_repeat_words = reference_text_metrics(row[1])
        line_stats = (
            (len(key) - 1, len(docs_by_key[key])) for key in get_line_keys(row)
        )
        n_remaining = n_words - sum(
            size for size, n_docs in line_stats if n_docs > (10 if size < 3 else 3)
        )
        failed = n_words < 10 or 100 * n_repeat_words > 20 * n_words
        return (
            row[0],
            failed,
            not failed and n_remaining >= 10 and 100 * n_remaining >= 30 * n_words,
        )

    expected = to_multiset(map(expected_flags, docs))
    assert len({row[1:] for row in expected}) == 3
    result_df = apply_quality_rules(make_table(docs), col("source"))
    assert to_multiset(rows(result_df, "doc_id", "base_failed", "kept")) == expected


@pytest.mark.parametrize("keep_first", [False, True])
def test_removes_only_lines_meeting_min_sites(make_table, keep_first):
    cases = [
        ((1, "own 1\nshared\n\ntwo sites", "a"), "own 1\n\ntwo sites", 1),
        ((2, " shared\r\nown 2\nshared\n", "b"), "own 2\n", 2),
        ((3, "shared", None), "", 1),
        ((3, "shared", None), "", 1),
        ((3, "two sites\n\nSHARED", "b"), "two sites\n\nSHARED", 0),
        ((None, "two sites\nshared", "b"), "two sites", 1),
        *((row, row[1], 0) for row in edge_case_rows()),
    ]
    if keep_first:
        cases[0] = (cases[0][0], cases[0][0][1], 0)
    docs_df = make_table([row for row, _, _ in cases])
    cleaned_df = remove_boilerplate(
        docs_df, col("source"), BoilerplateRules(3, keep_first)
    )
    assert to_multiset(cleaned_df.collect()) == to_multiset(
        (row[0], text, row[2], *["extra"] * len(CONFLICTING_COLUMNS), n_removed)
        for row, text, n_removed in cases
    )


def test_threshold_is_exact_with_low_precision_sketch(spark):
    lines_df = spark.range(150, 600).selectExpr(
        "id AS line", "explode(sequence(1, id)) AS doc_id"
    )
    lines_df = lines_df.withColumn("origin", expr("concat(line, '/', doc_id)"))
    result_df = find_boilerplate_lines(
        lines_df, BoilerplateRules(min_sites=300, sketch_bits=7)
    )
    assert rows(result_df) == [(line, 1) for line in range(300, 600)]


def test_text_metrics_match_brute_force(make_table):
    rng = Random(1)
    fragments = ["a ", "a ", "b ", "A\n", "\n", "é😀\t", "<#>\r\n", " "]
    docs = [
        (n, "".join(rng.choices(fragments[: 1 + n % 8], k=n % 61))) for n in range(200)
    ]
    docs += [*edge_case_rows(), (200, f"{random_text(rng, 60_000)}\n" * 3)]
    result_df = apply_quality_rules(make_table(docs), col("source"))
    expected = [(row[0], *reference_text_metrics(row[1])) for row in docs]
    assert to_multiset(
        result_df.select("doc_id", *METRIC_COLUMNS, "base_failed").collect()
    ) == to_multiset(
        (*row, row[1] < 10 or 100 * row[-1] > 20 * row[1]) for row in expected
    )


def test_removes_frequent_lines_per_host_and_rejects_depleted_documents(make_table):
    rng = Random(2)
    bodies = [random_text(rng, n_words) for n_words in (30, 30, 30, 9, 30, 30)]
    footers = [
        f"Printed on {day} May by the evening shift" for day in (1, 22, 3, 4, 5, 6)
    ]
    footers[2] = f" {footers[2].upper()}\r".replace(" BY ", " \t BY  ")
    hosts = [None, None, None, None, "b", "c"]
    docs = [(n, f"{bodies[n]}\n{footers[n]}\nYes.", hosts[n]) for n in range(6)]
    docs[3] = (3, f"{bodies[3]}\n{footers[3]}", None)
    result_df = apply_quality_rules(make_table(docs + [docs[5]] * 4), col("source"))
    columns = ["doc_id", "clean_text", "n_removed_words", "base_failed", "kept"]
    assert rows(result_df, *columns) == [
        *((n, f"{bodies[n]}\nYes.", 8, False, True) for n in range(3)),
        (3, bodies[3], 8, False, False),
        *((n, docs[n][1], 0, False, True) for n in [4, *[5] * 5]),
    ]
