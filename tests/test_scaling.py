"""Test operator correctness and parallelism under skew, with a third of the rows on one key."""

import json
from collections import Counter
from datetime import datetime
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tests.tables import SETTINGS, make_document, get_query_plan, rows
from tillbook.operators import graphs, keyed, ordered, outbox
from tillbook.plans import invoicing
from tillbook.queries import posting

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "64",
}


def make_skewed_rows(rng, num_rows):
    """Return (key, time, row index) tuples, about a third of which have key 0."""
    keys = [rng.choice([0, *rng.sample(range(40), 2)]) for _ in range(num_rows)]
    return [(key, rng.randrange(50), index) for index, key in enumerate(keys)]


def test_skew_join_optimization_applies_to_joins_between_aggregations(
    spark, configured, capsys
):
    lines = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "hash(id) AS value"
    )
    min_values = lines.groupBy("key").agg(F.min("value").alias("first"))
    filtered = keyed.anti_join(lines, spark.range(1, 9).toDF("key"), ["key"])
    grouped = keyed.lookup_join(filtered, min_values, ["key"]).groupBy("key")
    above_min_count = count_if(col("value") > col("first")).alias("later")
    result = grouped.agg(above_min_count).filter("later > 0")
    with configured(LARGE_TABLE_CONF):
        assert result.collect() == [(0, 29_999)]
    plan = get_query_plan(result, capsys)
    assert "(skew=true) LeftAnti" in plan and "(skew=true) LeftOuter" in plan


def test_null_join_keys_never_match(spark):
    df = spark.createDataFrame([(None, "x"), (1, "y")], "key int, value string")
    assert rows(keyed.lookup_join(df.select("key"), df, ["key"])) == [
        (None, None),
        (1, "y"),
    ]
    assert rows(keyed.anti_join(df, df, ["key"])) == [(None, "x")]


def test_new_ids_are_unique_across_partitions_and_above_existing_ids(spark):
    with_ids = keyed.with_new_ids(spark.range(0, 1000, 1, 7), "id", spark.range(500))
    ids = {row.id for row in with_ids.collect()}
    assert len(ids) == 1000 and min(ids) == 500


def test_running_sums_carry_across_range_buckets(spark, many_partitions):
    data = make_skewed_rows(Random(1), 900)
    df = spark.createDataFrame(data, "key int, time int, value int")
    for keys in (["key"], []):
        running_totals, expected = Counter(), {}
        for key, _, value in sorted(data, key=lambda row: row[1:]):
            group = key if keys else None
            expected[value] = running_totals[group]
            running_totals[group] += value
        result = ordered.with_preceding_sum(
            df, keys, ["time", "value"], "value", "before"
        )
        assert dict(rows(result, "value", "before")) == expected


def test_as_of_join_matches_latest_strictly_earlier_event(spark, many_partitions):
    rng = Random(2)
    probes = make_skewed_rows(rng, 300)
    events = make_skewed_rows(rng, 200)
    dfs = (
        spark.createDataFrame(side, "key int, time int, n int")
        for side in (probes, events)
    )
    result = ordered.as_of_join(*dfs, ["key"], ["time"], "event")
    assert rows(result, "n", "event.time") == [
        (n, max((t for k, t, _ in events if k == key and t < time), default=None))
        for key, time, n in probes
    ]


def test_connected_components_of_long_path_and_star_with_small_chunks(
    spark, many_partitions
):
    path = [f"p{n}" for n in Random(3).sample(range(200), 200)]
    edges = [
        *zip(path, path[1:]),
        *(("s", f"s{n}") for n in range(100)),
        ("x", "x1"),
        ("x1", "x"),
    ]
    edges_df = spark.createDataFrame(edges, "a string, b string")
    labels = rows(graphs.connected_components(edges_df, chunk_edges=16))
    assert len(labels) == 303
    assert sorted(Counter(label for _, label in labels).values()) == [2, 101, 200]
    assert all(node[0] == label[0] for node, label in labels)


def test_find_roots_resolves_deep_chain(spark):
    edges = spark.range(1, 301).selectExpr(
        "id AS node", "IF(id > 200, 0, id - 1) AS parent"
    )
    expected = [(node, 0, node if node <= 200 else 1) for node in range(1, 301)]
    assert rows(graphs.find_roots(edges)) == expected


def test_invoice_with_identical_timestamps_renders_in_multiple_fragments(
    make_books, many_partitions
):
    midnight = datetime(2025, 3, 20)
    entries = range(100, 160)
    books = make_books(
        store_map=[{"warehouse": "W1"}],
        sales_ledger=[
            dict(txn_key=n, sold_at=midnight, doc_num=n, doc_entry=n) for n in entries
        ],
        erp_documents=[make_document(n) for n in entries],
    )
    documents = invoicing.draft_invoices(books, SETTINGS).documents
    fragment_sizes = rows(outbox.render_json_fragments(documents), "line_count")
    assert len(fragment_sizes) == 8 and max(fragment_sizes) <= (10,)
    body = json.loads(outbox.build_invoice_requests(documents, SETTINGS).first().body)
    assert [line["BaseEntry"] for line in body["DocumentLines"]] == list(entries)


def test_allocation_pushes_down_unposted_filter_and_avoids_python_udfs(
    spark, sample_dir, capsys
):
    plan = get_query_plan(posting.transaction_outcomes(spark, sample_dir), capsys)
    assert "Or(IsNull(doc_num),EqualTo(doc_num,-1))" in plan
    assert "description" not in plan and "Python" not in plan
    assert plan.count("from_json(StructField(parts") == 1
