"""Column expressions for the lines and words of a text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
)

from tillbook.llm.rows import bind_once, row_key_columns

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\v\f\r"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def split_lines(text: Column) -> Column:
    """Split the text on line feeds."""
    return split(text, "\n")


def trim_line(line: Column) -> Column:
    """Strip leading and trailing whitespace. A blank line becomes the empty string."""
    return btrim(line, lit(WHITE_SPACE))


def explode_lines(docs: DataFrame, origin: Column) -> DataFrame:
    """Return one row per non-blank line, with the row key, `origin`, `position` and trimmed `line`.

    A null origin is replaced by the empty string.
    """
    origin_col = coalesce(origin.cast("string"), lit("")).alias("origin")
    keyed = docs.select(*row_key_columns(), origin_col, "text")
    exploded = keyed.select(
        "*", posexplode(split_lines(col("text"))).alias("position", "line")
    )
    return (
        exploded.drop("text")
        .withColumn("line", trim_line(col("line")))
        .filter("line != ''")
    )


def remove_lines(text: Column, positions: Column) -> Column:
    """Remove the lines at `positions`. The text is unchanged if `positions` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(
            transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return when(positions.isNull(), text).otherwise(
        bind_once(split_lines(text), join_remaining_lines)
    )
