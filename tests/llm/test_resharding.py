"""Test that resharding minimizes bytes moved, rewrites only affected files and loses no rows."""

from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_arrow_table, edge_case_rows, random_text
from tests.tables import to_multiset, rows
from tillbook.llm import queries, resharding
from tillbook.llm.flow import plan_transfers

SIZE_LISTS = st.lists(st.integers(0, 20), max_size=7)


@settings(database=None, deadline=None)
@given(SIZE_LISTS, SIZE_LISTS, st.lists(st.sampled_from("abc"), min_size=7, max_size=7))
def test_plan_minimizes_cross_shard_and_cross_zone_bytes(sizes, capacities, zones):
    assume(sum(sizes) <= sum(capacities))
    transfers = plan_transfers(
        dict(enumerate(sizes)), capacities, dict(enumerate(zones))
    )
    sent = Counter()
    received = Counter()
    surplus = Counter()
    zone_surplus = Counter()
    for source, target, size in transfers:
        sent[source] += size
        received[target] += size
    surplus.update(dict(enumerate(sizes)))
    surplus.subtract(dict(enumerate(capacities)))
    for shard, size in surplus.items():
        zone_surplus[zones[shard]] += size
    assert sent == Counter(dict(enumerate(sizes)))
    assert received <= Counter(dict(enumerate(capacities)))
    assert (
        sum(size for source, target, size in transfers if source != target)
        == (+surplus).total()
    )
    assert (
        sum(
            size for source, target, size in transfers if zones[source] != zones[target]
        )
        == (+zone_surplus).total()
    )


def test_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="can't hold 5 bytes"):
        plan_transfers({0: 5}, [2, 2])


def test_transfer_count_is_bounded_for_thousands_of_shards():
    assert len(plan_transfers(dict.fromkeys(range(3000), 4), [3] * 4000)) <= 7000


def test_rewrites_only_affected_files(spark, tmp_path):
    (tmp_path / "old").mkdir()
    for file_index, name in enumerate(["0 a", "0 b[1]", "0 c%", "1 a"]):
        table = make_arrow_table(
            "documents", [(10 * file_index + n, "123456789") for n in range(10)]
        )
        pq.write_table(table, tmp_path / f"old/{name}.parquet")
    docs_df = spark.read.parquet(f"{tmp_path}/old")
    old_layout = resharding.compute_layout(
        docs_df, lambda uri: int(uri.rpartition("/")[2][0])
    )
    assert old_layout.sizes() == {0: 300, 1: 100}

    new_layout = resharding.reshard(
        spark, old_layout, [150, 120, 130], f"{tmp_path}/new"
    )
    assert new_layout.sizes() == {0: 150, 1: 120, 2: 130}
    assert set(new_layout.files) & set(old_layout.files) == {
        old_layout.files[0],
        old_layout.files[3],
    }
    assert resharding.load_layout(spark, f"{tmp_path}/new") == new_layout
    result_df = resharding.read_shards(spark, new_layout).drop("shard", "slot")
    assert to_multiset(result_df.collect()) == to_multiset(
        docs_df.drop("shard").collect()
    )
    assert (
        resharding.reshard(spark, new_layout, [150, 120, 130], f"{tmp_path}/again")
        == new_layout
    )


def test_shards_are_balanced_with_contiguous_slots_despite_skew(spark, make_corpus):
    rng = Random(1)
    docs = [
        (n, random_text(rng, 900) if n % 3 else "one text " * 500) for n in range(300)
    ]
    docs += edge_case_rows(1000)
    actual = queries.balanced_shards(spark, make_corpus(documents=docs)).collect()
    sizes = [len((row[1] or "").encode()) + 1 for row in docs]
    assert to_multiset((row.doc_id, row.size) for row in actual) == to_multiset(
        zip((d[0] for d in docs), sizes)
    )
    rows_by_shard = defaultdict(list)
    for row in actual:
        rows_by_shard[row.shard].append(row)
    assert sorted(rows_by_shard) == list(range(8))
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - sum(sizes) / 8) <= max(sizes)


@pytest.mark.parametrize("longest", [40, 9000])
def test_assigns_each_row_to_target_shard_of_its_middle_byte(
    spark, make_corpus, longest
):
    """The 9000-byte case covers a single row larger than several shards combined."""
    rng = Random(2)
    docs = [(n, "x" * (longest if n == 70 else rng.randrange(40))) for n in range(200)]
    data_dir = make_corpus(documents=docs)
    old_shards = [
        pq.read_table(path).to_pylist()
        for path in sorted(Path(data_dir).glob("doc*/*"))
    ]
    sizes = {
        shard: sum(len(row["text"]) + 1 for row in shard_rows)
        for shard, shard_rows in enumerate(old_shards)
    }
    capacities = [len(range(shard, sum(sizes.values()), 8)) for shard in range(8)]
    transfers_local_first = sorted(
        plan_transfers(sizes, capacities), key=lambda t: (t[0] != t[1], t[1])
    )
    expected = []
    for shard, shard_rows in enumerate(old_shards):
        byte_targets = [
            target
            for source, target, size in transfers_local_first
            if source == shard
            for _ in range(size)
        ]
        for row in shard_rows:
            size = len(row["text"]) + 1
            expected.append((row["doc_id"], byte_targets[size // 2]))
            del byte_targets[:size]
    assert rows(queries.balanced_shards(spark, data_dir), "doc_id", "shard") == expected
