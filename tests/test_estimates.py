"""Test that sketches stay within their error bounds and models beat baselines on held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from math import dist, isfinite
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from tests.tables import SETTINGS, rows, run_reference_sql
from tillbook import Books
from tillbook.models import demand, duty, posting_risk
from tillbook.operators import key_filter
from tillbook.queries import estimates
from tillbook.reports import summaries


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_distinct_goods_lines(data_dir):
    lines = {
        (r["transaction_id"], r["item_line_id"]): r
        for r in run_reference_sql(data_dir, "eligible_rows")
    }
    return [
        line for line in lines.values() if not line["is_fee"] and not line["is_service"]
    ]


def area_under_curve(scored):
    success_scores = sorted(row.risk for row in scored if row.failed is False)
    failure_scores = [row.risk for row in scored if row.failed]
    u_statistic = (
        sum(
            bisect_left(success_scores, risk) + bisect_right(success_scores, risk)
            for risk in failure_scores
        )
        / 2
    )
    return u_statistic / (len(success_scores) * len(failure_scores))


def test_activity_estimates_are_within_five_percent(spark, data_dir):
    tickets, skus = defaultdict(set), defaultdict(set)
    for line in run_reference_sql(data_dir, "eligible_rows"):
        store = line["store"]
        week = line["day"] - timedelta(line["day"].weekday())
        levels = {
            "store_week": (store, week),
            "store": (store, None),
            "week": (None, week),
        }
        for level, group in {**levels, "total": (None, None)}.items():
            tickets[level, *group].add(line["pos_key"].upper())
            skus[level, *group].add(line["sku"].strip().upper())
    result = estimates.approx_store_activity(spark, data_dir).collect()
    assert Counter(row[:3] for row in result) == Counter(tickets.keys())
    for row in result:
        assert row.tickets == pytest.approx(len(tickets[row[:3]]), rel=0.05)
        assert row.skus == pytest.approx(len(skus[row[:3]]), rel=0.05)


def test_quantiles_are_ticket_values_within_rank_tolerance(spark, data_dir):
    ticket_totals = Counter()
    groups = defaultdict(list)
    for line in run_reference_sql(data_dir, "ledger_lines"):
        if not line["is_return"]:
            trans_type = (line["trans_type"] or "DF").upper()
            ticket_totals[line["store"], trans_type, line["txn_key"]] += line["amount"]
    for (store, trans_type, _), value in ticket_totals.items():
        groups[store, trans_type].append(value)
        groups[None, trans_type].append(value)
    result = estimates.ticket_value_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.tickets for row in result} == {
        key: len(v) for key, v in groups.items()
    }
    for row in result:
        values = sorted(groups[row[:2]])
        tolerance = 0.005 * row.tickets + 1
        for name, quantile in summaries.QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.tickets
                <= max_rank + tolerance
            )


@pytest.mark.parametrize("one_in", [40, 500])
def test_frequent_skus_are_exact_even_with_few_counters(spark, sample_dir, one_in):
    sales = [
        line
        for line in run_reference_sql(sample_dir, "eligible_rows")
        if not line["is_refund"]
    ]
    counts = Counter(line["sku"].strip().upper() for line in sales)
    lines_df = Books(spark, sample_dir)["pos_lines"].repartition(5)
    expected = [
        (sku, n, len(sales)) for sku, n in counts.items() if n * one_in >= len(sales)
    ]
    assert (
        rows(summaries.find_frequent_skus(lines_df, one_in, SETTINGS))
        == sorted(expected)
        != []
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    ledger_keys = {
        (r["txn_key"].upper(), r["line_no"])
        for r in run_reference_sql(data_dir, "ledger_lines")
    }
    pos_keys = {
        (r["pos_key"].upper(), r["line_no"])
        for r in run_reference_sql(data_dir, "eligible_rows")
    }
    result = rows(estimates.seen_key_prefilter(spark, data_dir))
    assert [row[:2] for row in result] == sorted(pos_keys)
    positives = {row[:2] for row in result if row[2]}
    assert pos_keys & ledger_keys <= positives
    assert len(positives - ledger_keys) <= 0.02 * len(pos_keys - ledger_keys) + 5


def test_bloom_filter_uses_under_four_bytes_per_line(spark, data_root):
    books = Books(spark, str(data_root / "sf0.1"))
    books.commit({"ledger_key_filter": key_filter.build_bloom_filter(books.ledger())})
    (filter_dir,) = books.folders("ledger_key_filter")
    size_bytes = sum(
        file.stat().st_size for file in Path(filter_dir.removeprefix("file:")).iterdir()
    )
    assert size_bytes < 4 * books.ledger().count()


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(spark, sample_dir):
    start, units = date(2025, 3, 24), Counter()
    for line in get_distinct_goods_lines(sample_dir):
        if not line["is_refund"]:
            units[line["sku"], line["day"]] += abs(line["qty"])
    known_skus = sorted({sku for sku, day in units if day < start})
    keys = [
        (sku, start + timedelta(offset)) for sku in known_skus for offset in range(7)
    ]
    result = rows(estimates.forecast_sku_demand(spark, sample_dir))
    assert [row[:3] for row in result] == [(*key, units[key]) for key in keys]
    actual = [float(row[2]) for row in result]
    forecast = [row[3] for row in result]
    last_week = [float(units[sku, day - timedelta(7)]) for sku, day in keys]
    assert dist(actual, forecast) <= 0.85 * dist(actual, last_week)
    assert sum(forecast) == pytest.approx(sum(actual), rel=0.2)

    history_df = (
        Books(spark, sample_dir)["pos_lines"]
        .filter("sold_at < '2025-03-24'")
        .repartition(5)
    )
    history_only_result = rows(demand.forecast_demand(history_df, start, SETTINGS))
    assert [row[3] for row in history_only_result] == forecast


def test_duty_prediction_is_accurate_without_label_leakage(spark, sample_dir):
    duty_counts = defaultdict(Counter)
    for line in get_distinct_goods_lines(sample_dir):
        duty_counts[line["sku"]][
            line["duty"] if (line["item_duty"] or "").strip() else None
        ] += 1
    predictions = {
        row.sku: row for row in estimates.predict_item_duty(spark, sample_dir).collect()
    }
    assert {sku: (row.blank_lines, row.label) for sku, row in predictions.items()} == {
        sku: (n[None], "DF" if n["DF"] > n["DP"] else "DP" if n["DP"] else None)
        for sku, n in duty_counts.items()
    }
    is_correct = [
        row.predicted == row.label for row in predictions.values() if row.label
    ]
    assert sum(is_correct) >= 0.9 * len(is_correct)

    sku = min(sku for sku, row in predictions.items() if row.label == "DF")
    flipped_duty = when(col("sku") == sku, "DutyPaid").otherwise(col("item_duty"))
    lines_df = (
        Books(spark, sample_dir)["pos_lines"]
        .withColumn("item_duty", flipped_duty)
        .repartition(5)
    )
    relabeled = (
        duty.predict_item_duty(lines_df, SETTINGS).filter(col("sku") == sku).first()
    )
    assert (relabeled.label, relabeled.p_df) == ("DP", predictions[sku].p_df)


@pytest.mark.parametrize(("size", "least"), [("sf0.01", 0.65), ("sf0.1", 0.75)])
def test_risk_model_meets_minimum_auc_on_holdout(spark, data_root, size, least):
    scored = estimates.posting_failure_risk(spark, str(data_root / size)).collect()
    assert area_under_curve(scored) >= least


def test_risk_model_ignores_posting_results_of_scored_transactions(spark, messy_dir):
    start = date(2025, 3, 10)
    ledger_df = Books(spark, messy_dir).ledger()
    scored = rows(
        posting_risk.predict_posting_failure_risk(ledger_df, start), "txn_key", "risk"
    )
    assert scored and all(0 <= risk <= 1 for _, risk in scored)
    is_past = ~col("txn_key").isin([key for key, _ in scored])
    masked_columns = {
        name: when(is_past, col(name)) for name in ("doc_num", "doc_entry", "warehouse")
    }
    rescored_df = posting_risk.predict_posting_failure_risk(
        ledger_df.withColumns(masked_columns).repartition(5), start
    )
    assert rows(rescored_df, "txn_key", "risk") == scored


def test_models_and_bloom_filter_handle_no_training_data(make_books):
    books = make_books(pos_lines=[{"qty": 0, "item_duty": None}], sales_ledger=[{}])
    lines_df = books["pos_lines"]
    start = date(2025, 3, 21)
    assert (
        rows(demand.forecast_demand(lines_df, start, SETTINGS), "forecast")
        == [(0.0,)] * 7
    )
    assert rows(duty.predict_item_duty(lines_df, SETTINGS), "label", "p_df") == [
        (None, 0.5)
    ]
    risk = (
        posting_risk.predict_posting_failure_risk(books.ledger(), date(2025, 3, 1))
        .first()
        .risk
    )
    assert isfinite(risk) and 0 <= risk <= 1
    empty_filter = key_filter.build_bloom_filter(books.ledger().limit(0))
    assert rows(key_filter.probe_bloom_filter(lines_df, empty_filter, SETTINGS)) == [
        ("1T1", 1, False)
    ]
