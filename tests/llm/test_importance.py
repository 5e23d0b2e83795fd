"""Test importance weights, scores and ranks against a pure-Python reference implementation."""

import hashlib
import math
import re
import zlib
from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import ascii_lower, edge_case_rows, random_text
from tests.tables import to_multiset, rows
from tillbook.llm import queries
from tillbook.llm.importance import SamplingSettings, Features, rank_documents, resample

COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]
FOREIGN_SYLLABLES = "xa xe xi qo qu".split()


def reference_ranking(docs, target, features, sampling):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    def hash_ngrams(text):
        words = tokenize(text)
        ngram_sizes = range(1, features.max_words + 1)
        ngrams = (
            words[i : i + n] for n in ngram_sizes for i in range(len(words) - n + 1)
        )
        return [
            zlib.crc32(" ".join(ngram).encode()) % features.buckets for ngram in ngrams
        ]

    source_counts, target_counts = (
        Counter(b for row in table for b in hash_ngrams(row[1]))
        for table in (docs, target)
    )
    source_total = source_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    eligible, ineligible = [], []
    for doc_id, text, *_ in docs:
        hash_key = f"{sampling.seed}:{'' if doc_id is None else doc_id}"
        uniform = (
            int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        weight = sum(map(log_ratios.get, doc_buckets := hash_ngrams(text)))
        row = (
            doc_id,
            len(doc_buckets),
            weight,
            weight + math.floor(-1000 * math.log(-math.log(uniform))),
        )
        (eligible if len(tokenize(text)) >= sampling.min_words else ineligible).append(
            row
        )
    eligible.sort(key=lambda row: (-row[3], row[0] is not None, row[0]))
    sample_size = len(eligible) * sampling.percent // 100
    return [
        (*row, rank if rank <= sample_size else None)
        for rank, row in enumerate(eligible + ineligible, 1)
    ]


@pytest.mark.parametrize(
    ("features", "items"),
    [(Features(1), 20), (Features(3, buckets=997), 20), (Features(2), 0)],
)
def test_ranks_match_reference(make_table, many_partitions, features, items):
    rng = Random(1)
    sampling = SamplingSettings(percent=70, min_words=12)
    docs = [(n, random_text(rng, rng.randrange(40))) for n in range(150)]
    docs += [
        (200, "A-b_C,d1 É é;;x\x7fy\x80z@"),
        (201, "one"),
        (202, "..."),
        *edge_case_rows(5000),
    ]
    target = [(n, random_text(rng, 15)) for n in range(items)] + [(None, None)] * bool(
        items
    )
    ranked_df = rank_documents(
        make_table(docs), make_table(target, "benchmark"), features, sampling
    )
    assert to_multiset(rows(ranked_df, *COLUMNS)) == to_multiset(
        reference_ranking(docs, target, features, sampling)
    )


def test_breaks_score_ties_by_lowest_doc_id(make_table, many_partitions):
    docs = [(n, "ba de") for n in range(1500)]
    target = [(1, "ba")]
    sampling = SamplingSettings(50, min_words=1)
    expected = reference_ranking(docs, target, Features(), sampling)
    assert len({row[3] for row in expected if row[4]}) < 750
    ranked_df = rank_documents(
        make_table(docs), make_table(target, "benchmark"), draw=sampling
    )
    assert to_multiset(rows(ranked_df, *COLUMNS)) == to_multiset(expected)


def test_resample_selects_rows_similar_to_target_and_preserves_columns(make_table):
    rng = Random(2)
    texts = [
        random_text(rng, 50) if n % 10 else random_text(rng, 50, FOREIGN_SYLLABLES)
        for n in range(200)
    ]
    docs_df = make_table(list(enumerate(texts)))
    target_df = make_table(
        [(n, random_text(rng, 200, FOREIGN_SYLLABLES)) for n in range(50)], "benchmark"
    )
    sampled_df = resample(docs_df, target_df)
    assert sampled_df.columns == docs_df.columns
    assert rows(sampled_df, "doc_id", "text") == list(enumerate(texts))[::10]


def test_sample_corpus_ranks_match_reference(spark, sample_dir):
    docs, target = (
        list(zip(*pq.read_table(f"{sample_dir}/{name}.parquet").to_pydict().values()))
        for name in ("documents", "benchmark")
    )
    actual = queries.importance_ranks(spark, sample_dir).collect()
    assert to_multiset(actual) == to_multiset(
        reference_ranking(docs, target, Features(1), SamplingSettings())
    )
