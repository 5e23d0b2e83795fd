"""Prediction of posting failure risk per transaction."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expm1,
    isnotnull,
    lit,
    try_divide,
    upper,
    when,
    xxhash64,
)

from tillbook.functions.ledger import (
    FAILED_DOC_NUM,
    document_kind,
    is_posted,
    line_duty,
)
from tillbook.functions.money import null_to_zero
from tillbook.operators.keyed import lookup_join
from tillbook.sources.scratch import materialize

CAUSE_KEY = ["kind", "cause"]
HAZARD_TYPE = "decimal(24,12)"

# Smoothing pseudo-count: each cause starts with this many transactions at its kind's mean hazard.
PRIOR_TRANSACTIONS = 5
# More iterations overfit by attributing each failure to fewer and fewer rare causes.
ATTRIBUTION_PASSES = 2


def predict_posting_failure_risk(ledger: DataFrame, start: date) -> DataFrame:
    """Predict the `risk` of each transaction from `start` on, training on earlier posting attempts.

    Any single cause can fail a transaction: an out-of-stock SKU, a till with no mapping for a duty
    type, or a misconfigured store. Each cause has a hazard, and hazards are additive. They are
    fitted by expectation-maximisation: each failure is attributed to its causes in proportion to
    their hazards, and each hazard is re-estimated as attributed failures per transaction.
    """
    failed = when(bool_or(col("doc_num") == FAILED_DOC_NUM), True).when(
        bool_or(is_posted()), False
    )
    transactions = ledger.groupBy("txn_key").agg(
        F.min("sold_at").cast("date").alias("business_date"), failed.alias("failed")
    )
    causes = materialize(
        lookup_join(_extract_causes(ledger), transactions, ["txn_key"])
    )
    is_past = col("business_date") < start
    hazards, mean_hazards = _fit_hazards(causes.filter(is_past & isnotnull("failed")))
    scored = lookup_join(
        lookup_join(causes.filter(~is_past), hazards, CAUSE_KEY), mean_hazards, ["kind"]
    )
    total_hazard = null_to_zero(F.sum(coalesce("hazard", "mean")))
    risk = -expm1(-total_hazard)
    return scored.groupBy("txn_key", "business_date", "failed").agg(risk.alias("risk"))


def _extract_causes(ledger: DataFrame) -> DataFrame:
    """Return each transaction's distinct potential failure causes as hashes.

    Columns written by posting are excluded to avoid target leakage.
    """
    causes_by_kind = {
        "article": xxhash64("sku", document_kind()),
        "till": xxhash64("store", upper("drawer"), upper(line_duty())),
        "store": xxhash64("store"),
    }
    lines = ledger.select(
        "txn_key", *(cause.alias(kind) for kind, cause in causes_by_kind.items())
    )
    return lines.unpivot("txn_key", list(causes_by_kind), *CAUSE_KEY).distinct()


def _fit_hazards(training_data: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the `hazard` per observed cause, and the `mean` per kind for unseen causes."""
    exposure = training_data.groupBy(*CAUSE_KEY).agg(count("*").alias("exposure"))
    failures = training_data.filter("failed").select("txn_key", *CAUSE_KEY)
    mean_hazard = null_to_zero(F.sum("blame")).cast("double") / F.sum("exposure")
    smoothed_failures = null_to_zero("blame").cast("double") + PRIOR_TRANSACTIONS * col(
        "mean"
    )
    hazard = (smoothed_failures / (col("exposure") + PRIOR_TRANSACTIONS)).cast(
        HAZARD_TYPE
    )
    candidate_causes = failures.withColumn("hazard", lit(1).cast(HAZARD_TYPE))
    for _ in range(ATTRIBUTION_PASSES):
        cause_stats = materialize(
            exposure.join(_attribute_failures(candidate_causes), CAUSE_KEY, "left")
        )
        mean_hazards = cause_stats.groupBy("kind").agg(
            mean_hazard.cast(HAZARD_TYPE).alias("mean")
        )
        hazards = lookup_join(cause_stats, mean_hazards, ["kind"]).select(
            *CAUSE_KEY, hazard.alias("hazard")
        )
        candidate_causes = lookup_join(failures, hazards, CAUSE_KEY)
    return hazards, mean_hazards


def _attribute_failures(candidate_causes: DataFrame) -> DataFrame:
    """Split each failure among its causes by hazard and sum the shares per cause as `blame`."""
    totals = candidate_causes.groupBy("txn_key").agg(
        F.sum("hazard").alias("all_hazards")
    )
    share = try_divide(col("hazard").cast("double"), "all_hazards").cast(HAZARD_TYPE)
    return (
        lookup_join(candidate_causes, totals, ["txn_key"])
        .groupBy(*CAUSE_KEY)
        .agg(F.sum(share).alias("blame"))
    )
