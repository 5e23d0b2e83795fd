"""Running sums and as-of joins over groups of any size.

A plain window would sort a whole group in one task. Instead, rows are range-partitioned by
(keys, order_by), so a skewed group spans many partitions. Each partition is scanned independently
and then combined with its group's aggregate from earlier partitions, which takes one row each.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, spark_partition_id, struct

from tillbook.functions.money import null_to_zero
from tillbook.operators.keyed import semi_join
from tillbook.sources.scratch import materialize


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`: the sum of `value_col` over a group's preceding rows, or 0 if none.

    Keys must not be null, and `order_by` must be unique within a group. If `keys` is empty, the
    sum runs over the whole DataFrame.
    """
    scanned = _prefix_scan(df, keys, order_by, value_col, F.sum)
    return scanned.withColumn(
        output_col, null_to_zero("_within") + null_to_zero("_carried")
    ).drop("_within", "_carried")


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`: the max of `value_col` over a group's preceding rows, or null if none."""
    scanned = _prefix_scan(df, keys, order_by, value_col, F.max)
    return scanned.withColumn(output_col, greatest("_within", "_carried")).drop(
        "_within", "_carried"
    )


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add `output_col`: the `order_by` columns of the last event strictly before each row of `df`.

    Both sides must have the `keys` and `order_by` columns, and keys must not be null. This costs
    one sort of both sides and avoids joining each row to every event for its key.
    """
    matching_events = semi_join(events.select(*keys, *order_by), df, keys).distinct()
    timeline = df.unionByName(
        matching_events.withColumn("_event", struct(*order_by)),
        allowMissingColumns=True,
    ).withColumn("_is_event", isnotnull("_event"))
    tie_breakers = [column for column in df.columns if column not in (*keys, *order_by)]
    scanned = with_preceding_max(
        timeline, keys, [*order_by, "_is_event", *tie_breakers], "_event", output_col
    )
    return scanned.filter(~col("_is_event")).drop("_event", "_is_event")


def with_range_partition_id(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Range-partition `df` by `order_by` and add each row's partition id as `output_col`.

    Partition boundaries are sampled, so they may differ each time the result is computed.
    """
    return df.repartitionByRange(*order_by).withColumn(output_col, spark_partition_id())


def _prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Aggregate preceding rows in the same partition (`_within`) and earlier ones (`_carried`).

    The partitioned data is materialized so that both aggregates use the same boundaries.
    """

    def aggregate_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return agg_func(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    partitioned = materialize(with_range_partition_id(df, [*keys, *order_by], "_slice"))
    partition_keys = [*keys, "_slice"]
    # This window has one row per partition of a group, so it stays small even without keys.
    carryover = (
        partitioned.groupBy(*partition_keys)
        .agg(agg_func(value_col).alias(value_col))
        .select(
            *partition_keys, aggregate_preceding(keys, ["_slice"]).alias("_carried")
        )
        .filter(isnotnull("_carried"))
    )
    local_scan = partitioned.withColumn(
        "_within", aggregate_preceding(partition_keys, order_by)
    )
    return local_scan.join(carryover, partition_keys, "left").drop("_slice")
