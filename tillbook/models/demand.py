"""Daily demand forecasting per SKU."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    datediff,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform_values,
    try_divide,
    try_element_at,
    weekday,
)

from tillbook.functions import pos
from tillbook.functions.dates import sale_date
from tillbook.functions.money import null_to_zero, total
from tillbook.operators.ingest import filter_eligible_lines
from tillbook.settings import Settings
from tillbook.sources.scratch import materialize

HORIZON_DAYS = 7
# Exponential time decay: a day's weight halves every four weeks.
HALF_LIFE_DAYS = 28


def forecast_demand(pos_lines: DataFrame, start: date, settings: Settings) -> DataFrame:
    """Return the daily `forecast` and `actual` units so far per SKU for the week from `start`.

    Most SKUs sell too rarely to estimate their own weekly seasonality, so the forecast is the
    SKU's recent share of chain-wide units times the recent chain-wide mean for that weekday.
    Only days before `start` are used for training.
    """
    business_date = col("business_date")
    daily_sales = materialize(
        filter_eligible_lines(pos_lines, settings)
        .filter(pos.is_sale() & pos.is_goods(settings))
        .select(*pos.POS_LINE_ID, "sku", sale_date().alias("business_date"), "qty")
        .distinct()
        .groupBy("sku", "business_date")
        .agg(total(F.abs("qty")).alias("actual"))
    )
    history = daily_sales.filter(business_date < start)
    sku_volumes = history.groupBy("sku").agg(_weighted_units(start).alias("volume"))
    horizon = array(
        *(lit(start + timedelta(days=offset)) for offset in range(HORIZON_DAYS))
    )
    forecast = col("volume") * try_element_at(
        _weekday_shares(history, start), weekday(business_date)
    )
    return (
        sku_volumes.withColumn("business_date", explode(horizon))
        .join(
            daily_sales.filter(business_date >= start), ["sku", "business_date"], "left"
        )
        .select(
            "sku",
            business_date,
            null_to_zero("actual").alias("actual"),
            null_to_zero(forecast).alias("forecast"),
        )
    )


def _weekday_shares(history: DataFrame, start: date) -> Column:
    """Return a map from weekday to its mean daily units as a share of chain-wide weighted units.

    Days without sales count as 0 units.
    """
    daily_totals = history.groupBy("business_date").agg(total("actual").alias("actual"))
    date_range = sequence(F.min("business_date"), lit(start - timedelta(days=1)))
    calendar = daily_totals.agg(
        date_range.alias("days"),
        map_from_entries(collect_list(struct("*"))).alias("units"),
    ).select(explode("days").alias("business_date"), "units")
    weekday_totals = (
        calendar.withColumn(
            "actual", null_to_zero(try_element_at("units", "business_date"))
        )
        .groupBy(weekday("business_date").alias("weekday"))
        .agg(
            _weighted_units(start).alias("volume"),
            F.sum(_decay_weight(start)).alias("days"),
        )
    )
    mean_units = try_divide(col("volume").cast("double"), "days")
    weekday_means = collect_list(struct("weekday", mean_units))
    shares = transform_values("means", lambda _, units: try_divide(units, "volume"))
    totals = weekday_totals.agg(
        map_from_entries(weekday_means).alias("means"), F.sum("volume").alias("volume")
    )
    return totals.select(shares).scalar()


def _decay_weight(start: date) -> Column:
    age_days = datediff(lit(start), "business_date")
    return F.pow(lit(0.5), age_days / HALF_LIFE_DAYS).cast("decimal(7,6)")


def _weighted_units(start: date) -> Column:
    return F.sum(col("actual") * _decay_weight(start))
