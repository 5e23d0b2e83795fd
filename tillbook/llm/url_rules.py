"""Allow and block rules for hosts and paths, where the longest matching rule wins.

A short list of rules is compiled into a single column expression. A DataFrame of rules, such as a
blocklist of millions of domains, is matched with equi-joins instead. Each address is expanded into
join keys: every parent domain of its host, with the path truncated to each path length found in
that domain's rules. This avoids joining a page to every rule for its host, and the rules don't
need to fit on a single machine.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    left,
    lit,
    make_valid_utf8,
    min_by,
    regexp_count,
    sequence,
    struct,
    substring_index,
    translate,
    when,
)

from tillbook.llm.rows import unique_column_name
from tillbook.operators.keyed import lookup_join
from tillbook.sources.scratch import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

_INVALID_VERDICT_MESSAGE = f"a rule's verdict is {ALLOW} or {BLOCK}"
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class Rule:
    """A `verdict` for URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(_INVALID_VERDICT_MESSAGE)

    @property
    def domain(self) -> str:
        """The ASCII-lowercased host used for matching."""
        return self.host.translate(_TO_LOWER)

    @property
    def name(self) -> str:
        """The identifier of this rule in the output."""
        return self.domain + self.path


Rules = Sequence[Rule] | DataFrame


def lowercase_host(host: Column) -> Column:
    """Lowercase the ASCII letters in `host`, leaving all other characters unchanged."""
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def with_best_rule(pages: DataFrame, rules: Rules, output_col: str) -> DataFrame:
    """Add a new `output_col` with the name and verdict of the best rule for each host and path.

    The longest matching rule wins, and block rules win ties. The value is null if no rule matches.
    If `rules` is a DataFrame, it must have the fields of `Rule` as columns. Null paths are treated
    as empty, rules with a null host are ignored, and duplicates are removed. Raises ValueError for
    any verdict other than allow or block.
    """
    if not isinstance(rules, DataFrame):
        return pages.withColumn(output_col, _match_rules_inline(rules))

    rules_df, metrics = _materialize_rules(rules)
    # No rule depends on more than this suffix and prefix, so match each distinct pair only once.
    host_suffix = substring_index("host", ".", -metrics["labels"])
    path_prefix = left("path", lit(metrics["path_length"]))
    addresses_df = pages.select(
        host_suffix.alias("ending"), path_prefix.alias("beginning")
    ).distinct()
    join_keys = {
        unique_column_name(pages, "host_key"): host_suffix,
        unique_column_name(pages, "path_key"): path_prefix,
    }
    return lookup_join(
        pages,
        materialize(_match_rules_by_join(addresses_df, rules_df)).toDF(
            *join_keys, output_col
        ),
        join_keys,
    )


def build_rule_lookup_keys(addresses_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Expand each address into every (host, path) join key that could match a rule.

    `addresses_df` holds the host suffix in `ending` and the path prefix in `beginning`. The number
    of distinct path lengths per host is bounded by its longest path, however many rules it has.
    """
    label_counts = sequence(lit(1), _label_count("ending"))
    domains_df = addresses_df.withColumn("labels", explode(label_counts)).selectExpr(
        "ending", "beginning", "substring_index(ending, '.', -labels) AS host"
    )
    lengths_df = rules_df.groupBy("host").agg(
        collect_set(F.length("path")).alias("lengths")
    )
    prefix_lengths = F.filter("lengths", lambda length: length <= F.length("beginning"))
    exploded_df = lookup_join(domains_df, lengths_df, ["host"], "inner").withColumn(
        "length", explode(prefix_lengths)
    )
    return exploded_df.select(
        *domains_df.columns, left("beginning", "length").alias("path")
    )


def _materialize_rules(rules: DataFrame) -> tuple[DataFrame, dict]:
    """Deduplicate rules by host and path, then materialize and validate them.

    Also returns metrics with the maximum number of host `labels` and the maximum `path_length`.
    """
    host, path = (
        make_valid_utf8(col(name).cast("string")) for name in ("host", "path")
    )
    is_block, is_allow = (
        col("verdict").eqNullSafe(verdict) for verdict in (BLOCK, ALLOW)
    )
    rules_df, metrics = materialize_with_metrics(
        rules.filter(host.isNotNull())
        .groupBy(
            lowercase_host(host).alias("host"), coalesce(path, lit("")).alias("path")
        )
        .agg(
            bool_or(is_block).alias("blocks"),
            bool_and(is_block | is_allow).alias("valid"),
        ),
        labels=coalesce(F.max(_label_count("host")), lit(1)),
        path_length=coalesce(F.max(F.length("path")), lit(0)),
        invalid=count_if(~col("valid")),
    )
    if metrics["invalid"]:
        raise ValueError(_INVALID_VERDICT_MESSAGE)
    return rules_df.drop("valid"), metrics


def _match_rules_by_join(addresses_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    matches_df = lookup_join(
        build_rule_lookup_keys(addresses_df, rules_df),
        rules_df,
        ["host", "path"],
        "inner",
    )
    name = concat("host", "path")
    verdict = when(col("blocks"), BLOCK).otherwise(ALLOW)
    rule = struct(name.alias("name"), verdict.alias("verdict"))
    best_rule = min_by(rule, struct(-F.length(name), ~col("blocks"), name))
    return matches_df.groupBy(*addresses_df.columns).agg(best_rule.alias("rule"))


def _match_rules_inline(rules: Sequence[Rule]) -> Column:
    dotted_host = concat(lit("."), "host")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    match_exprs = (
        when(
            dotted_host.endswith(f".{rule.domain}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted_rules
    )
    return coalesce(
        *match_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )


def _label_count(host_col: str) -> Column:
    return regexp_count(host_col, lit(r"\.")) + 1
