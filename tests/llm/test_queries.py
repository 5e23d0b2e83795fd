"""Test each query's output schema, empty-input handling and parity with any reference SQL."""

import duckdb
import pytest

from tests.tables import to_multiset
from tillbook.llm import queries

SCORES_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
EXPECTED_SCHEMAS = {
    queries.language_model_scores: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,"
    "train_tokens:bigint,base_score:double,score:double,perplexity:double",
    queries.balanced_shards: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,"
    "slot:bigint,grown_shard:int",
    queries.benchmark_leaks: "doc_id:bigint,contaminated:boolean,n_items:bigint,item_id:bigint,"
    "coverage:double,reparameterised:boolean",
    queries.toxicity_scores: SCORES_SCHEMA,
    queries.page_articles: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.texts_without_boilerplate: "doc_id:bigint,text:string,n_removed_lines:bigint",
    queries.near_duplicate_groups: "doc_id:bigint,n_shingles:bigint,component_id:bigint,"
    "kept:boolean",
    queries.token_digests: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.quality_verdicts: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,"
    "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean,"
    "n_removed_lines:bigint,n_removed_words:bigint,depleted:boolean",
    queries.quality_scores: SCORES_SCHEMA,
    queries.importance_ranks: "doc_id:bigint,n_features:bigint,weight:bigint,score:bigint,"
    "rank:bigint",
}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_expected_schema_and_no_rows(spark, make_corpus, query):
    df = query(spark, make_corpus())
    assert (df.schema.simpleString(), df.collect()) == (
        f"struct<{EXPECTED_SCHEMAS[query]}>",
        [],
    )


@pytest.mark.parametrize(
    "query", [queries.texts_without_boilerplate, queries.quality_verdicts]
)
def test_native_query_matches_reference_sql_without_python_udfs(
    spark, sample_dir, capsys, query
):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    df = query(spark, sample_dir)
    assert to_multiset(df.collect()) == to_multiset(
        connection.execute(queries.get_reference_sql(query)).fetchall()
    )
    df.explain()
    assert not any(
        map(capsys.readouterr().out.__contains__, ["Python", "Pandas", "Arrow"])
    )
