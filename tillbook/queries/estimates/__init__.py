"""Queries based on sketches and models, which return approximate results with an error bound."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import demand, duty, posting_risk
from tillbook.operators import key_filter
from tillbook.queries import QUARTER_END_SETTINGS
from tillbook.reports import summaries
from tillbook.settings import Settings
from tillbook.sources.books import Books

# Minimum support: a SKU is frequent if it appears on at least 1 in N sale lines.
FREQUENT_SKU_SUPPORT_DENOMINATOR = 500
# Posting risk is scored for transactions from this many days before the run date onwards.
RISK_HOLDOUT_DAYS = 21


def approx_store_activity(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Write sketches per store and week, then use them to estimate distinct ticket and SKU counts."""
    books = Books(spark, data_dir)
    sketches = summaries.build_activity_sketches(books["pos_lines"], settings)
    books.commit(replace={"activity_sketches": sketches})
    return summaries.estimate_activity(books["activity_sketches"])


def ticket_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of ticket value, per store and across all stores."""
    return summaries.estimate_ticket_value_quantiles(Books(spark, data_dir).ledger())


def frequent_skus(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Return the most frequently sold SKUs, which trigger the most stock checks."""
    return summaries.find_frequent_skus(
        Books(spark, data_dir)["pos_lines"], FREQUENT_SKU_SUPPORT_DENOMINATOR, settings
    )


def seen_key_prefilter(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Write a Bloom filter of ledger keys and probe it for POS lines that may already be loaded."""
    books = Books(spark, data_dir)
    books.commit(
        replace={"ledger_key_filter": key_filter.build_bloom_filter(books.ledger())}
    )
    return key_filter.probe_bloom_filter(
        books["pos_lines"], books["ledger_key_filter"], settings
    )


def forecast_sku_demand(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Return forecast demand and actual sales for the week before the run date."""
    forecast_start = settings.run_date - timedelta(days=demand.HORIZON_DAYS)
    return demand.forecast_demand(
        Books(spark, data_dir)["pos_lines"], forecast_start, settings
    )


def predict_item_duty(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Predict each SKU's probability of being duty free, to help review lines with a blank duty type."""
    return duty.predict_item_duty(Books(spark, data_dir)["pos_lines"], settings)


def posting_failure_risk(
    spark: SparkSession, data_dir: str, settings: Settings = QUARTER_END_SETTINGS
) -> DataFrame:
    """Train on older transactions and predict each recent one's probability of failing to post."""
    holdout_start = settings.run_date - timedelta(days=RISK_HOLDOUT_DAYS)
    return posting_risk.predict_posting_failure_risk(
        Books(spark, data_dir).ledger(), holdout_start
    )
