"""A blocked Bloom filter of the ledger's line keys, stored as a table so it scales to any size.

Each key sets a few bits in one 64-bit word. Building the filter is an aggregation and probing it
is a join, so no single node has to hold the whole filter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, pmod, xxhash64

from tillbook.functions.ledger import LINE_KEY
from tillbook.functions.money import null_to_zero
from tillbook.operators import ingest
from tillbook.settings import Settings

# A word and its index take 16 bytes: 3.2 bytes per key, for a false positive rate of about 1%.
KEYS_PER_WORD = 5
BITS_PER_KEY = 6


def build_bloom_filter(ledger: DataFrame) -> DataFrame:
    """Build the filter as one row per non-zero word, each with the filter's total `word_count`."""
    word_count = ledger.selectExpr(f"1 + count(*) DIV {KEYS_PER_WORD}").scalar()
    return (
        ingest.get_loaded_keys(ledger)
        .withColumn("word_count", word_count)
        .groupBy("word_count", _word_index(col("word_count")))
        .agg(bit_or(_bit_mask()).alias("bits"))
    )


def probe_bloom_filter(
    pos_lines: DataFrame, bloom_filter: DataFrame, settings: Settings
) -> DataFrame:
    """Flag whether each eligible line key may be in the ledger. There are no false negatives."""
    word_count = bloom_filter.select("word_count").limit(1).scalar()
    maybe_seen = null_to_zero("bits").bitwiseAND(col("mask")) == col("mask")
    return (
        ingest.filter_eligible_lines(pos_lines, settings)
        .withColumns(ingest.load_key_columns())
        .select(*LINE_KEY)
        .distinct()
        .select("*", _word_index(word_count), _bit_mask().alias("mask"))
        .join(bloom_filter, "word_no", "left")
        .select(*LINE_KEY, maybe_seen.alias("maybe_seen"))
    )


def _word_index(word_count: Column) -> Column:
    return pmod(xxhash64(*LINE_KEY), word_count).alias("word_no")


def _bit_mask() -> Column:
    """Return a key's bit mask, with positions taken from successive 6-bit chunks of a second hash."""
    hash_sql = f"xxhash64({', '.join(LINE_KEY)}, 'bits')"
    bit_positions = (
        f"CAST(({hash_sql} >>> {6 * i}) & 63 AS INT)" for i in range(BITS_PER_KEY)
    )
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))
