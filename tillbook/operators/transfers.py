"""Compute stock shortfalls for quarantined lines and plan warehouse transfers to cover them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    get,
    greatest,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    struct,
    upper,
    when,
)

from tillbook.functions.ledger import LINE_KEY, error_class, is_unposted, line_duty
from tillbook.functions.money import TOTAL_TYPE, null_to_zero, total
from tillbook.functions.pos import is_goods
from tillbook.functions.text import normalize_code
from tillbook.operators import tills
from tillbook.operators.allocation import with_available_stock
from tillbook.operators.keyed import anti_join, with_match_flag, lookup_join
from tillbook.operators.ordered import with_preceding_sum
from tillbook.settings import Settings
from tillbook.sources.scratch import materialize, run_concurrently

# Bonded and duty-paid stock must not be mixed, so a SKU is transferred only within its duty type.
POOL_KEY = ["sku", "duty"]
STOCK_LOCATION_KEY = ["sku", "target"]
ACCOUNT_DAY_KEY = ["card_code", "business_date"]


def stock_shortfall(
    errors: DataFrame,
    ledger: DataFrame,
    store_map: DataFrame,
    stock: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return the shortfall per SKU and warehouse for lines quarantined as out of stock."""
    demand = (
        _get_open_demand(errors, ledger, store_map, settings)
        .filter((col("error_class") == "no_stock") & isnotnull("target"))
        .groupBy("sku", col("target").alias("warehouse"))
        .agg(
            total("units").alias("needed"),
            count_distinct("txn_key").alias("transactions"),
        )
    )
    return (
        with_available_stock(demand, stock, "warehouse")
        .withColumn("shortfall", (col("needed") - col("available")).cast(TOTAL_TYPE))
        .filter(col("shortfall") > 0)
    )


def plan_transfers(
    errors: DataFrame,
    ledger: DataFrame,
    store_map: DataFrame,
    stock: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Plan stock transfers that allow quarantined transactions to post in full.

    A warehouse supplies only stock that its own unposted lines don't need, and only to a warehouse
    of the same duty type. Stock is moved for a transaction only if all its out-of-stock lines can
    be fulfilled. Selection is greedy: account-days blocked by the fewest transactions come first,
    then the smallest demands.

    Each row is a `quantity` of a SKU to move. `transactions` counts the unblocked transactions that
    need the SKU at the destination, and `days` counts their account-days that leave quarantine.
    """
    demand = _get_open_demand(errors, ledger, store_map, settings)
    demand = tills.with_day_key(demand, store_map, "left")
    duty_types = store_map.groupBy(normalize_code("warehouse").alias("target")).agg(
        F.min(upper("duty_type")).alias("duty")
    )
    demand, stock = run_concurrently(
        ledger.sparkSession,
        lambda: materialize(
            demand.select(
                "txn_key", *ACCOUNT_DAY_KEY, *STOCK_LOCATION_KEY, "units", "error_class"
            )
        ),
        lambda: materialize(stock.select("sku", "warehouse", "available")),
    )
    blocking_txns = (
        demand.filter(isnotnull("error_class"))
        .select("txn_key", *ACCOUNT_DAY_KEY)
        .distinct()
    )
    surplus = materialize(_find_surplus_stock(demand, stock, duty_types))
    fulfillable = materialize(
        _select_fulfillable_claims(
            _build_ranked_claims(demand, blocking_txns, stock, duty_types, surplus)
        )
    )
    shortfalls = (
        fulfillable.groupBy(*POOL_KEY, "target")
        .agg(
            (F.sum("units") - F.max("available")).alias("units"),
            count("*").alias("transactions"),
        )
        .filter(col("units") > 0)
        .join(
            _count_unblocked_days(fulfillable, blocking_txns),
            STOCK_LOCATION_KEY,
            "left",
        )
    )
    return _match_surplus_to_demand(surplus, shortfalls)


def _get_open_demand(
    errors: DataFrame, ledger: DataFrame, store_map: DataFrame, settings: Settings
) -> DataFrame:
    """Return unposted goods lines with their `units`, `target` warehouse and any `error_class`."""
    lines = ledger.filter(is_unposted() & is_goods(settings)).join(
        errors.select(*LINE_KEY, error_class().alias("error_class")), LINE_KEY, "left"
    )
    with_warehouses = lookup_join(
        lines, tills.warehouse_lists(store_map), tills.till_join_key(line_duty())
    )
    target = upper(get(tills.candidate_warehouses(), 0))
    return with_warehouses.withColumns({"target": target, "units": F.abs("qty")})


def _find_surplus_stock(
    demand: DataFrame, stock: DataFrame, duty_types: DataFrame
) -> DataFrame:
    """Return the surplus `units` per warehouse for SKUs that have out-of-stock lines."""
    needed_skus = (
        demand.filter(col("error_class") == "no_stock").select("sku").distinct()
    )
    reserved = demand.groupBy(*STOCK_LOCATION_KEY).agg(F.sum("units").alias("reserved"))
    locations = lookup_join(
        stock.withColumnRenamed("warehouse", "target"),
        needed_skus,
        ["sku"],
        "left_semi",
    )
    return (
        lookup_join(locations, duty_types, ["target"], "inner")
        .join(reserved, STOCK_LOCATION_KEY, "left")
        .select(
            *POOL_KEY,
            "target",
            (col("available") - null_to_zero("reserved")).alias("units")
        )
        .filter(col("units") > 0)
    )


def _build_ranked_claims(
    demand: DataFrame,
    blocking_txns: DataFrame,
    stock: DataFrame,
    duty_types: DataFrame,
    surplus: DataFrame,
) -> DataFrame:
    """Return demand per quarantined transaction and stock location, with rank and pool `supply`."""
    out_of_stock = demand.filter(col("error_class") == "no_stock")
    blocking_counts = blocking_txns.groupBy(*ACCOUNT_DAY_KEY).agg(
        count("*").alias("crowd")
    )
    ranks = (
        lookup_join(out_of_stock, blocking_counts, ACCOUNT_DAY_KEY)
        .groupBy("txn_key")
        .agg(
            struct(F.min("crowd").isNull(), F.min("crowd"), F.sum("units")).alias(
                "rank"
            )
        )
    )
    claims = out_of_stock.groupBy("txn_key", *STOCK_LOCATION_KEY).agg(
        total("units").alias("units")
    )
    claims = lookup_join(
        with_available_stock(claims, stock, "target"), duty_types, ["target"]
    )
    pool_supply = surplus.groupBy(*POOL_KEY).agg(total("units").alias("supply"))
    claims = lookup_join(lookup_join(claims, ranks, ["txn_key"]), pool_supply, POOL_KEY)
    return materialize(
        claims.fillna({"duty": ""}).withColumn("supply", null_to_zero("supply"))
    )


def _select_fulfillable_claims(claims: DataFrame) -> DataFrame:
    """Keep the claims of transactions that can be fully met when allocated in rank order."""
    order_by = ["rank", "txn_key", "target"]
    is_infeasible = isnull("target") | (_shortfall_units(col("units")) > col("supply"))
    feasible = anti_join(claims, claims.filter(is_infeasible), ["txn_key"])
    location_totals = with_preceding_sum(
        feasible, STOCK_LOCATION_KEY, order_by[:2], "units", "ahead"
    )
    prior_transfer_units = when(col("ahead") > 0, _shortfall_units(col("ahead")))
    transfer_units = _shortfall_units(col("ahead") + col("units")) - null_to_zero(
        prior_transfer_units
    )
    location_totals = location_totals.withColumn(
        "moving", transfer_units.cast(TOTAL_TYPE)
    )
    pool_totals = with_preceding_sum(
        location_totals, POOL_KEY, order_by, "moving", "gone"
    )
    exceeds_supply = (col("moving") > 0) & (col("gone") + col("moving") > col("supply"))
    return anti_join(feasible, pool_totals.filter(exceeds_supply), ["txn_key"]).drop(
        "rank", "supply"
    )


def _shortfall_units(units: Column) -> Column:
    return greatest(units - col("available"), lit(0))


def _count_unblocked_days(
    fulfillable: DataFrame, blocking_txns: DataFrame
) -> DataFrame:
    """Count, per destination stock location, the account-days left with no blocking transaction."""
    flagged = with_match_flag(
        blocking_txns.filter(isnotnull("card_code")), fulfillable, ["txn_key"], "served"
    )
    unblocked = anti_join(flagged, flagged.filter(~col("served")), ACCOUNT_DAY_KEY)
    return (
        lookup_join(fulfillable, unblocked, ["txn_key"], "inner")
        .groupBy(*STOCK_LOCATION_KEY)
        .agg(count_distinct(*ACCOUNT_DAY_KEY).alias("days"))
    )


def _match_surplus_to_demand(surplus: DataFrame, shortfalls: DataFrame) -> DataFrame:
    """Match surplus to shortfalls within each pool by intersecting cumulative quantity intervals.

    Both sides are ordered largest first. Each overlap is one transfer, so a pool yields fewer
    transfers than it has stock locations. A pool has at most one row per warehouse on each side,
    which bounds the size of the window partitions.
    """
    locations = surplus.withColumn("gives", lit(True)).unionByName(
        shortfalls.withColumn("gives", lit(False)), allowMissingColumns=True
    )
    cumulative_window = Window.partitionBy(*POOL_KEY, "gives").orderBy(
        desc("units"), "target"
    )
    units = col("units").cast(TOTAL_TYPE)
    intervals = (
        locations.repartition(*POOL_KEY)
        .withColumn("end", F.sum(units).over(cumulative_window).cast(TOTAL_TYPE))
        .withColumn("start", col("end") - units)
    )
    fill_window = Window.partitionBy(*POOL_KEY).orderBy("start", "gives")
    location = struct("target", "end", "transactions", "days")
    overlaps = intervals.select(
        "sku",
        "start",
        last(when(col("gives"), location), ignorenulls=True)
        .over(fill_window)
        .alias("donor"),
        last(when(~col("gives"), location), ignorenulls=True)
        .over(fill_window)
        .alias("receiver"),
    )
    return (
        overlaps.filter(isnotnull("donor") & isnotnull("receiver"))
        .select(
            "sku",
            col("donor.target").alias("from_warehouse"),
            col("receiver.target").alias("to_warehouse"),
            (least("donor.end", "receiver.end") - col("start"))
            .cast(TOTAL_TYPE)
            .alias("quantity"),
            "receiver.transactions",
            null_to_zero("receiver.days").alias("days"),
        )
        .filter(col("quantity") > 0)
    )
