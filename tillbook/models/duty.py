"""Classification of SKUs as duty free or duty paid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    format_string,
    least,
    lit,
    log,
    log2,
    lower,
    regexp_extract_all,
    struct,
    upper,
    when,
)

from tillbook.functions import pos
from tillbook.functions.money import null_to_zero
from tillbook.functions.text import first_matching_label, has_text, null_to_empty
from tillbook.operators.ingest import filter_eligible_lines
from tillbook.operators.keyed import lookup_join
from tillbook.settings import Settings
from tillbook.sources.scratch import materialize

# Smoothing pseudo-count: each feature starts with this many SKUs at the chain-wide class ratio.
PRIOR_ARTICLES = 2
# Number of buckets for the share of a SKU's lines that are on duty-paid tickets.
SHARE_STEPS = 8
# Cap on the log2 volume bucket: the share is considered reliable for SKUs with 2^4 lines or more.
VOLUME_STEPS = 4


def predict_item_duty(pos_lines: DataFrame, settings: Settings) -> DataFrame:
    """Return each SKU's count of blank-duty lines, `label` from its other lines, and prediction.

    The model is naive Bayes over two feature types: how often the SKU is sold on duty-paid
    tickets, and the words in its descriptions. Words are correlated, so only those with the highest
    and lowest duty-free odds are used. Each SKU's own label is subtracted from all counts before
    scoring, which gives leave-one-out validation at the cost of a single fit.
    """
    line_counts = materialize(_count_lines_by_description(pos_lines, settings))
    articles = materialize(_label_articles(line_counts))
    features = _extract_features(line_counts, articles)
    feature_counts = features.groupBy("is_word", "clue").agg(
        F.sum("df").alias("clue_df"), F.sum("dp").alias("clue_dp")
    )
    class_counts = articles.select(
        struct(F.sum("df").alias("df"), F.sum("dp").alias("dp"))
    ).scalar()
    duty_free_count = _leave_one_out_count("chain.df", "df")
    duty_paid_count = _leave_one_out_count("chain.dp", "dp")
    prior = (duty_free_count + 1) / (duty_free_count + duty_paid_count + 2)
    prior_log_odds = log(col("prior") / (1 - col("prior")))
    feature_log_odds = log(
        (_leave_one_out_count("clue_df", "df") + PRIOR_ARTICLES * col("prior"))
        / (_leave_one_out_count("clue_dp", "dp") + PRIOR_ARTICLES * (1 - col("prior")))
    )
    word_score = when(col("is_word"), feature_log_odds - prior_log_odds)
    sales_mix_score = when(~col("is_word"), feature_log_odds)
    log_odds = F.max(sales_mix_score) + null_to_zero(
        F.max(word_score) + F.min(word_score)
    )
    return (
        lookup_join(features, feature_counts, ["is_word", "clue"])
        .withColumn("chain", class_counts)
        .withColumn("prior", prior)
        .groupBy("sku", "blank_lines", "label")
        .agg((1 / (1 + exp(-log_odds))).alias("p_df"))
        .withColumn(
            "predicted",
            first_matching_label((col("p_df") >= 0.5, "DF"), otherwise="DP"),
        )
    )


def _count_lines_by_description(pos_lines: DataFrame, settings: Settings) -> DataFrame:
    """Return line counts per SKU and description."""
    flags = {
        "blank_lines": ~has_text("item_duty"),
        "df_lines": pos.item_duty() == "DF",
        "on_dp_tickets": upper("trans_type") == "DP",
    }
    return (
        filter_eligible_lines(pos_lines, settings)
        .filter(pos.is_goods(settings))
        .withColumns({"text": null_to_empty("description"), **flags})
        .select(*pos.POS_LINE_ID, "sku", "text", *flags)
        .distinct()
        .groupBy("sku", "text")
        .agg(count("*").alias("lines"), *(count_if(name).alias(name) for name in flags))
    )


def _label_articles(line_counts: DataFrame) -> DataFrame:
    """Return each SKU's label, its one-hot encoding (`df`, `dp`) and its sales-mix feature."""
    total_lines = F.sum("lines")
    labeled_lines = F.sum("lines") - F.sum("blank_lines")
    label = first_matching_label(
        (2 * F.sum("df_lines") > labeled_lines, "DF"), (labeled_lines > 0, "DP")
    )
    share_bucket = ceil(SHARE_STEPS * F.sum("on_dp_tickets") / total_lines)
    volume_bucket = least(floor(log2(total_lines)), lit(VOLUME_STEPS))
    return line_counts.groupBy("sku").agg(
        F.sum("blank_lines").alias("blank_lines"),
        label.alias("label"),
        label.eqNullSafe("DF").cast("int").alias("df"),
        label.eqNullSafe("DP").cast("int").alias("dp"),
        format_string("%d/%d", share_bucket, volume_bucket).alias("clue"),
    )


def _extract_features(line_counts: DataFrame, articles: DataFrame) -> DataFrame:
    """Return one row per SKU and feature: its sales mix and each distinct description word."""
    word = explode(regexp_extract_all(lower("text"), lit(r"([\p{L}\p{N}]+)")))
    words = line_counts.select(
        "sku", word.alias("clue"), lit(True).alias("is_word")
    ).distinct()
    return lookup_join(words, articles.drop("clue"), ["sku"]).unionByName(
        articles.withColumn("is_word", lit(False))
    )


def _leave_one_out_count(total_col: str, own_count_col: str) -> Column:
    return col(total_col) - col(own_count_col)
