"""Rule-based quality filtering, with built-in functions only.

A document fails if it is too short or repeats itself, or if little is left of it once the lines
that its host prints on many documents are gone.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    explode,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.lines import (
    WORD_PATTERN,
    split_lines,
    explode_lines,
    trim_line,
    text_or_empty,
    remove_lines,
)
from tillbook.llm.rows import ROW_KEY, join_on_row_key, bind_once, unique_column_name
from tillbook.operators.keyed import lookup_join
from tillbook.sources.scratch import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """A text needs `min_words` words, and at most `max_repeat_percent` of them in repeated windows.

    A line goes if more than `max_documents` of one host's documents have it. Lines of fewer than
    `short_line_words` words recur by chance, and have the limit `max_documents_short`. A document
    is depleted if that leaves fewer than `min_words` words, or `min_left_percent` of its words.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_documents: int = 3
    short_line_words: int = 3
    max_documents_short: int = 10
    min_left_percent: int = 30


def apply_quality_rules(
    docs: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the `MEASURES`, base_failed, n_removed_lines, n_removed_words, depleted, kept and
    `clean_text`, the text without its host's frequent lines.

    These replace columns of the same names. Texts are shuffled only if they are selected
    afterwards. A null text has no words, so it fails, and its clean text is null. All null hosts
    are one host. A repeated row is one document, and rows that share only their id are several. A
    very long text is measured in full, and an empty table stays empty.
    """
    measures = unique_column_name(docs, "measures")
    loss = unique_column_name(docs, "loss")
    losses = find_frequent_lines(docs, host, rules).groupBy(*ROW_KEY)
    losses = losses.agg(collect_set(struct("position", "words")).alias(loss))
    # Behind a generator, the measures are not computed again for every later mention of one.
    measured = docs.withColumn(measures, explode(array(text_metrics(text_or_empty()))))
    words = col(measures)["n_words"]
    repeats = col(measures)["n_repeat_words"]
    lost = coalesce(aggregate(col(loss)["words"], lit(0), lambda a, b: a + b), lit(0))
    left = words - lost
    failed = (words < rules.min_words) | (
        100 * repeats > rules.max_repeat_percent * words
    )
    little_left = (left < rules.min_words) | (
        100 * left < rules.min_left_percent * words
    )
    depleted = (lost > 0) & little_left
    verdict = {name: col(measures)[name] for name in METRIC_COLUMNS} | {
        "base_failed": failed,
        "n_removed_lines": coalesce(array_size(loss), lit(0)).cast("long"),
        "n_removed_words": lost.cast("long"),
        "depleted": depleted,
        "kept": ~failed & ~depleted,
        "clean_text": remove_lines(col("text"), col(loss)["position"]),
    }
    return join_on_row_key(measured, losses).withColumns(verdict).drop(measures, loss)


def find_frequent_lines(
    docs: DataFrame, host: Column, rules: QualityRules
) -> DataFrame:
    """The row key, `position` and number of `words` of each line that is over its host's limit.

    Lines are compared in lower case, with single spaces, and with every number read as 0, so that
    dates and counters don't hide a template.
    """
    spaced = regexp_replace(
        "line", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
    )

    def described(line: Column) -> Column:
        normalised = lower(regexp_replace(line, "[0-9]+", "0"))
        words = size(split(line, " "))
        return struct(
            xxhash64("origin", normalised).alias("host_line"), words.alias("words")
        )

    descriptions = inline(transform(array(spaced), described))
    lines = materialize(
        explode_lines(docs, host).select(*ROW_KEY, "position", descriptions)
    )
    is_short = col("words") < rules.short_line_words
    limit = when(is_short, rules.max_documents_short).otherwise(rules.max_documents)
    frequent = (
        lines.groupBy("host_line", "words")
        .agg(count_distinct(xxhash64(*ROW_KEY)).alias("documents"))
        .filter(col("documents") > limit)
    )
    return lookup_join(
        lines, frequent.select("host_line"), ["host_line"], "inner"
    ).drop("host_line")


def text_metrics(text: Column) -> Column:
    """A struct of the `MEASURES` of a text that isn't null.

    They count its words, their code points, the characters in `SYMBOL`, the lines with a word that
    equal an earlier line, and the words in windows of `REPEAT_WINDOW` that occur twice or more.
    """
    filled = F.filter(split_lines(text), lambda line: trim_line(line) != "")

    def measure(words: Column) -> Column:
        values = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            bind_once(filled, _count_duplicates),
            _count_repeated_words(words),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(METRIC_COLUMNS, values)
            )
        )

    return bind_once(regexp_extract_all(text, lit(WORD_PATTERN), 0), measure)


def _count_duplicates(values: Column) -> Column:
    """How many elements equal an earlier one."""
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Hashes show cheaply that most texts repeat nothing. The others' windows are sorted."""
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)

    def window(start: Column) -> list[Column]:
        # `slice` would copy all the words for each window.
        return [words[start + step] for step in range(REPEAT_WINDOW)]

    def covered(ordered: Column) -> Column:
        def has_twin(entry: Column, index: Column) -> Column:
            before = get(ordered, index - 1)
            after = get(ordered, index + 1)
            return (entry["text"] == before["text"]) | (entry["text"] == after["text"])

        repeated = F.filter(ordered, has_twin)["start"]
        spans = transform(
            repeated, lambda start: sequence(start, start + REPEAT_WINDOW - 1)
        )
        return size(array_distinct(flatten(spans)))

    def spelled(start: Column) -> Column:
        return struct(
            concat_ws(" ", *window(start)).alias("text"), start.alias("start")
        )

    hashes = transform(starts, lambda start: xxhash64(*window(start)))
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(bind_once(hashes, _count_duplicates) == 0, 0)
        .otherwise(bind_once(sort_array(transform(starts, spelled)), covered))
    )
