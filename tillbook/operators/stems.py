"""Key-prefix data skipping, so lookup cost scales with the keys requested, not the table size.

A transaction key ends in its till's sequence number, so 100 consecutive tickets share a prefix: the
key without its last two digits, hashed into the `stem` column. Rows are appended in time order, so
each prefix falls in only a few row groups, and Parquet dictionary filtering skips the groups that
contain none of the requested prefixes. The prefix depends only on the key, so an incorrect date can
never cause a row to be missed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import left, length, upper, xxhash64

from tillbook.functions.text import is_in_integers

COUNTER_DIGITS = 2
# Maximum number of prefixes pushed down to a scan. Larger lookups fall back to a full table scan.
MAX_KEY_PREFIXES = 20_000


def txn_key_prefix() -> Column:
    """Return a case-insensitive hash of the txn_key prefix."""
    key = upper("txn_key")
    return xxhash64(left(key, length(key) - COUNTER_DIGITS))


def filter_by_key_prefix(history: DataFrame, lookup_prefixes: DataFrame) -> DataFrame:
    """Filter the stored `history` to the rows whose `stem` is in `lookup_prefixes`.

    Returns `history` unfiltered if there are more than MAX_KEY_PREFIXES distinct prefixes.
    """
    prefixes = [
        prefix
        for (prefix,) in lookup_prefixes.select("stem")
        .distinct()
        .limit(MAX_KEY_PREFIXES + 1)
        .collect()
    ]
    return (
        history.filter(is_in_integers("stem", prefixes))
        if len(prefixes) <= MAX_KEY_PREFIXES
        else history
    )
