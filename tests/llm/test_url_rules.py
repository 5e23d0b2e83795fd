"""Test URL rule matching against checking every rule on every page. All URLs are synthetic."""

import re
from dataclasses import astuple
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import CONFLICTING_COLUMNS, ascii_lower
from tests.tables import to_multiset, rows
from tillbook.llm.url_filter import fit_url_model, classify_urls
from tillbook.llm.url_rules import ALLOW, BLOCK, Rule, build_rule_lookup_keys
from tillbook.sources.scratch import materialize

UNTRAINED_MODEL = fit_url_model(pa.array([], pa.string()), np.array([]))


def make_rules_df(spark, rules):
    return spark.createDataFrame(rules, "verdict string, host string, path string")


def random_url(rng, max_labels, max_path_length):
    """Return a random (host, path) pair.

    The alphabet is small so that rules overlap and tie. Host labels may be empty.
    """
    host = ".".join(
        rng.choices(["a", "b", "ab", "B", "É", ""], k=rng.randint(1, max_labels))
    )
    return (
        host,
        "".join(["/", *rng.choices("a/A😀", k=max_path_length)])[
            : rng.randint(0, max_path_length)
        ],
    )


def reference_rule_match(url, rules):
    host, path = re.fullmatch("x://([^/]*)(.*)", url or "x://").groups()
    matches = [
        (-len(rule.name), rule.verdict == ALLOW, rule.name, rule.verdict)
        for rule in rules
        if f".{ascii_lower(host)}".endswith(f".{ascii_lower(rule.host)}")
        and path.startswith(rule.path)
    ]
    return min(matches, default=(None, ALLOW))[-2:]


@pytest.mark.parametrize("count, as_table", [(40, False), (40, True), (1500, True)])
def test_selected_rule_matches_brute_force(spark, make_table, count, as_table):
    rng = Random(count)
    rules = [
        Rule(rng.choice([ALLOW, BLOCK]), *random_url(rng, 3, 4)) for _ in range(count)
    ]
    urls = ["x://" + "".join(random_url(rng, 5, 7)) for _ in range(1500)]
    urls += [None, None, "x://unlisted/", f"x://{'a.' * 50_000}b/{'a' * 100_000}"]
    pages_df = make_table([(None, url) for url in urls], "pages")
    extra_columns = [
        "host_key",
        "path_key",
        "ending",
        "beginning",
        "labels",
        "length",
        "blocks",
    ]
    pages_df = pages_df.withColumns(dict.fromkeys(extra_columns, pages_df.line))
    input_rules = make_rules_df(spark, list(map(astuple, rules))) if as_table else rules
    result_df = classify_urls(pages_df, UNTRAINED_MODEL, input_rules)
    expected = [
        (url, *reference_rule_match(url, rules), *["extra"] * len(extra_columns))
        for url in urls
    ]
    assert to_multiset(
        rows(result_df, "url", "rule", "verdict", *extra_columns)
    ) == to_multiset(expected)
    assert len({case[1] for case in expected}) > count // 8
    assert set(CONFLICTING_COLUMNS) <= set(result_df.columns)


def test_lookup_keys_stay_bounded_for_host_with_many_rules(spark):
    ids_df = spark.range(100_000)
    rules_df = ids_df.selectExpr(
        "'big.test' AS host", "concat('/user/', id, '/') AS path"
    )
    urls_df = ids_df.selectExpr(
        "'big.test' ending", "concat('/user/', id, '/posts') beginning"
    )
    assert build_rule_lookup_keys(urls_df, materialize(rules_df)).count() == 5 * 100_000


def test_handles_nulls_duplicate_rules_and_empty_tables(spark, make_table):
    pages_df = make_table([(1, "x://a.test/b"), (2, None)], "pages")
    rules = [
        (ALLOW, "TEST", None),
        (BLOCK, "test", ""),
        (BLOCK, "test", ""),
        (BLOCK, None, None),
    ]
    result_df = classify_urls(pages_df, UNTRAINED_MODEL, make_rules_df(spark, rules))
    assert rows(result_df, "page_id", "rule", "verdict") == [
        (1, "test", BLOCK),
        (2, None, ALLOW),
    ]
    assert (
        rows(classify_urls(pages_df, UNTRAINED_MODEL, make_rules_df(spark, [])), "rule")
        == [(None,)] * 2
    )
    assert classify_urls(
        make_table([], "pages"), UNTRAINED_MODEL, make_rules_df(spark, rules)
    ).isEmpty()


@pytest.mark.parametrize("verdict", ["deny", None])
def test_rejects_unknown_verdict(spark, make_table, verdict):
    with pytest.raises(ValueError):
        classify_urls(
            make_table([], "pages"),
            UNTRAINED_MODEL,
            make_rules_df(spark, [(verdict, "test", "")]),
        )
