"""Entry points that run each operator with its production settings, given (spark, data_dir).

`data_dir` is read-only and contains the Parquet tables documents, labels, benchmark and pages.
"""

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, lit, sha2, size

from tillbook.llm import resharding
from tillbook.llm.boilerplate import remove_boilerplate
from tillbook.llm.decontamination import flag_contaminated
from tillbook.llm.importance import Features, rank_documents
from tillbook.llm.language_model import score_corpus
from tillbook.llm.lines import text_or_empty
from tillbook.llm.main_text import extract_articles
from tillbook.llm.minhash import Similarity
from tillbook.llm.near_duplicates import group_near_duplicates
from tillbook.llm.quality_model import score_quality, train_quality
from tillbook.llm.quality_rules import METRIC_COLUMNS, apply_quality_rules
from tillbook.llm.tokenizing import Tokenizer, encode_and_decode
from tillbook.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tillbook.sources.scratch import new_scratch_path

NUM_SHARDS = 8
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"
# The fold that each model holds out from training, as (fold index, number of folds).
LANGUAGE_MODEL_FOLD = (0, 10)
TOXICITY_FOLD = (1, 3)
QUALITY_FOLD = (0, 5)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a hidden Markov model and a unigram baseline."""
    scored = score_corpus(
        read_table(spark, data_dir, "documents"), is_in_fold(*LANGUAGE_MODEL_FOLD)
    )
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    return scored.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "perplexity"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the documents into `NUM_SHARDS` shards of roughly equal size in bytes.

    Each input file is treated as an existing shard. Rewritten files go to a new scratch directory,
    and the result is read back from the new layout.
    """
    old_layout = resharding.compute_layout(read_table(spark, data_dir, "documents"))
    new_layout = resharding.reshard(
        spark,
        old_layout,
        old_layout.even_capacities(NUM_SHARDS),
        new_scratch_path(spark),
    )
    return resharding.read_shards(spark, new_layout).select(
        "doc_id",
        resharding.document_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different values."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, train_toxicity_model(spark, data_dir))
    return _select_predictions(scored, is_in_fold(*TOXICITY_FOLD), TOXICITY_THRESHOLD)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    n_chars = length("text").cast("long").alias("n_chars")
    return extract_articles(pages).select("page_id", "url", "text", n_chars)


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources from each document."""
    cleaned = remove_boilerplate(
        read_table(spark, data_dir, "documents"), col("source")
    )
    return cleaned.select("doc_id", "text", "n_removed_lines")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using MinHash over four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, Similarity(shingle_words=4)).drop("text_hash")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    token_ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return encode_and_decode(docs, load_default_tokenizer()).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, frequent-line removal counts and filter result."""
    results = apply_quality_rules(
        read_table(spark, data_dir, "documents"), col("source")
    )
    removal_cols = ["n_removed_lines", "n_removed_words", "depleted"]
    return results.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", *removal_cols
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_quality(
        docs, _load_training_labels(spark, data_dir, "quality", QUALITY_FOLD)
    )
    return _select_predictions(
        score_quality(docs, model), is_in_fold(*QUALITY_FOLD), QUALITY_THRESHOLD
    )


def importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by unigram similarity to the benchmark and rank them by weighted sampling."""
    docs, target = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    ranked = rank_documents(docs, target, Features(max_words=1))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def get_reference_sql(query: Callable[..., DataFrame]) -> str:
    """Return the reference DuckDB SQL for `query` over the same tables. Not every query has one."""
    return Path(__file__).with_name(f"{query.__name__}.sql").read_text("utf-8")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Check whether CRC32(doc_id) modulo `num_folds` equals `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in `data_dir`, excluding the held-out fold."""
    labels = _load_training_labels(spark, data_dir, "toxic", TOXICITY_FOLD)
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def load_default_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load `TOKENIZER_FILE` from `tokenizer_dir`, falling back to the TOKENIZER_DIR env variable."""
    return Tokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out_fold: tuple[int, int]
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~is_in_fold(*held_out_fold))
    return labels.select("doc_id", col(label_col).alias("label"))


def _select_predictions(
    scored: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)
