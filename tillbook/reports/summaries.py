"""Reports based on mergeable sketches: distinct counts, quantiles and frequent items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    percentile_approx,
    struct,
    trunc,
    upper,
)

from tillbook.functions import pos
from tillbook.functions.dates import sale_date
from tillbook.functions.ledger import line_type
from tillbook.functions.money import total
from tillbook.functions.text import first_matching_label, normalize_code
from tillbook.operators.ingest import filter_eligible_lines
from tillbook.settings import Settings

# 2^13 HyperLogLog registers: at most 8 kB per sketch, with a standard error of about 1.1 percent.
SKETCH_PRECISION = 13
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_activity_sketches(pos_lines: DataFrame, settings: Settings) -> DataFrame:
    """Build HyperLogLog sketches of distinct tickets and SKUs per store and week."""
    return (
        filter_eligible_lines(pos_lines, settings)
        .groupBy("store", trunc(sale_date(), "week").alias("week"))
        .agg(
            hll_sketch_agg(upper(pos.pos_key()), SKETCH_PRECISION).alias("tickets"),
            hll_sketch_agg(normalize_code("sku"), SKETCH_PRECISION).alias("skus"),
        )
    )


def estimate_activity(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per store-week, store, week and in total.

    Merges the sketches produced by `build_activity_sketches`.
    """
    all_stores = grouping("store") == 1
    all_weeks = grouping("week") == 1
    level = first_matching_label(
        (all_stores & all_weeks, "total"),
        (all_stores, "week"),
        (all_weeks, "store"),
        otherwise="store_week",
    )
    sketch_cols = ["tickets", "skus"]
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketch_cols
    )
    merged_df = sketches.cube("store", "week").agg(level.alias("level"), *estimates)
    return merged_df.select("level", "store", "week", *sketch_cols)


def estimate_ticket_value_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of sale value per store and type, and per type."""
    tickets_df = (
        ledger.filter(~col("is_return"))
        .groupBy("store", upper(line_type()).alias("trans_type"), "txn_key")
        .agg(total("amount").alias("value"))
    )
    estimates = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        tickets_df.groupingSets(
            [["store", "trans_type"], ["trans_type"]], "store", "trans_type"
        )
        .agg(count("*").alias("tickets"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def find_frequent_skus(
    pos_lines: DataFrame, inverse_support: int, settings: Settings
) -> DataFrame:
    """Return the SKUs on at least 1 / `inverse_support` of all sale lines, with exact counts.

    The first pass finds candidates using 2 * `inverse_support` counters per task, which rules out
    false negatives. The second pass counts only those candidates, so neither memory use nor
    shuffle size grows with SKU cardinality.
    """
    sales_df = filter_eligible_lines(pos_lines, settings).filter(pos.is_sale())
    skus_df = sales_df.select(normalize_code("sku").alias("sku"))
    freq_items_df = skus_df.stat.freqItems(["sku"], 1 / (2 * inverse_support))
    candidates_df = freq_items_df.select(explode("sku_freqItems").alias("candidate"))
    # The candidates and their counts are bounded by the number of counters, so they are safe to
    # broadcast and to collect into one array.
    counts_df = (
        skus_df.join(broadcast(candidates_df), col("sku") == col("candidate"), "left")
        .groupBy(col("candidate").alias("sku"))
        .agg(count("*").alias("line_count"))
    )
    counts_array = collect_list(struct("sku", "line_count"))
    return (
        counts_df.agg(
            counts_array.alias("counts"), F.sum("line_count").alias("total_lines")
        )
        .select(inline("counts"), "total_lines")
        .filter(
            isnotnull("sku")
            & (col("line_count") * inverse_support >= col("total_lines"))
        )
    )
