"""Table fixtures for the text operator tests."""

import pytest

from tests.llm.corpus import write_corpus
from tillbook.llm.queries import read_table


@pytest.fixture(scope="session")
def make_corpus(new_folder):
    """Return a factory that writes the given tables to a new data directory."""
    return lambda **tables: write_corpus(new_folder(), **tables)


@pytest.fixture(scope="session")
def make_table(spark, make_corpus):
    """Return a factory that builds a DataFrame from rows, backed by multiple Parquet files."""
    return lambda rows, name="documents": read_table(
        spark, make_corpus(**{name: rows}), name
    )
