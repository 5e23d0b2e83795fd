"""String helpers for normalizing, parsing and comparing manually entered codes."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, col, expr, lit, upper, when

WHITESPACE = " \t\r\n"
INTEGER_PATTERN = r"\A[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*\z"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks; Spark's `trim` strips only spaces."""
    return btrim(text, lit(WHITESPACE))


def normalize_code(text: Column | str) -> Column:
    """Trim and uppercase a code so that comparisons ignore padding and case."""
    return upper(trimmed(text))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def has_text(text: Column | str) -> Column:
    """True unless the text is null, empty or only whitespace. Never returns null."""
    text = as_column(text)
    starts_with_non_whitespace = text >= "!"
    return text.isNotNull() & (starts_with_non_whitespace | (trimmed(text) != ""))


def parse_integer(text: Column | str) -> Column:
    """Parse a 32-bit integer, allowing surrounding whitespace and a sign; return null if invalid."""
    text = as_column(text)
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def integer_or_zero(text: Column | str) -> Column:
    """Parse a store, company or branch number, defaulting to 0 if it is not a valid integer."""
    return coalesce(parse_integer(text), lit(0)).cast("bigint")


def is_in_integers(expression: str, values: Collection[int]) -> Column:
    """Build a SQL IN predicate for thousands of integers; `isin` sends each to the JVM separately."""
    in_list = ", ".join(f"{value:d}L" for value in values)
    return expr(f"{expression} IN ({in_list})") if values else lit(False)


def first_matching_label(
    *cases: tuple[Column, str], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching (condition, label) case; null conditions are false."""
    label = when(*cases[0])
    for case in cases[1:]:
        label = label.when(*case)
    return label.otherwise(otherwise)
