"""Bloom filter joins that shuffle only the small fraction of a wide table that may match.

When the lookup keys are too many to broadcast, a regular join shuffles every row of the other
table. These joins broadcast a Bloom filter of the keys instead, whose size is bounded regardless of
the key count. The filter has no false negatives. Its false positive rate rises as it fills, to
about 1 in 80 at five million keys, which affects run time but not results.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from tillbook.operators.keyed import JoinKeys, lookup_join

# Maximum number of 64-bit words in the filter. Only non-zero words are broadcast.
WORDS = 1 << 20
BITS_PER_KEY = 3


class BloomSplit(NamedTuple):
    """Rows split by a Bloom filter: `may_match` includes every true match, `rest` has none."""

    may_match: DataFrame
    rest: DataFrame


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: JoinKeys
) -> BloomSplit:
    """Split `rows` by whether their key may occur in `table`, without shuffling them.

    Null is treated as an ordinary key value. Each output re-evaluates both inputs, so they must be
    deterministic. Raises TypeError if the key types differ, since equal values would then hash
    differently.
    """
    probe_keys = list(keys.values() if isinstance(keys, Mapping) else keys)
    table_keys = table.select(*keys)
    if [dtype for _, dtype in rows.select(*probe_keys).dtypes] != [
        dtype for _, dtype in table_keys.dtypes
    ]:
        raise TypeError(f"both sides must have the same types for {', '.join(keys)}")
    word_index = f"(_hash >>> {6 * BITS_PER_KEY}) % {WORDS}"
    bit_positions = (
        f"CAST((_hash >>> {6 * i}) & 63 AS INT)" for i in range(BITS_PER_KEY)
    )
    mask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    bloom_filter = broadcast(
        table_keys.select(xxhash64(*keys).alias("_hash"))
        .groupBy(expr(word_index).alias("_word"))
        .agg(expr(f"bit_or({mask})").alias("_bits"))
    )
    hashed = rows.withColumn("_hash", xxhash64(*probe_keys))
    might_contain = expr(f"{word_index} = _word AND (({mask}) & ~_bits) = 0")
    splits = (
        hashed.join(bloom_filter, might_contain, how)
        for how in ("left_semi", "left_anti")
    )
    return BloomSplit(*(split.drop("_hash") for split in splits))


def sparse_lookup_join(
    rows: DataFrame, table: DataFrame, keys: JoinKeys, how: str = "left"
) -> DataFrame:
    """Return the same result as `lookup_join`, optimized for stored `rows` with few matches.

    Rows ruled out by the Bloom filter are not shuffled.
    """
    may_match, non_matching = split_by_bloom_filter(rows, table, keys)
    joined = lookup_join(may_match, table, keys, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(non_matching, allowMissingColumns=True)
