"""Five-stage pipeline from raw documents to training tokens; each stage reads the previous output.

A stage is a function of (spark, docs, data_dir), where `data_dir` contains the labels and
benchmark tables. Every stage except the last preserves its input columns.

When run as a script, it persists each stage's output and resumes from the last completed stage:

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR
"""

import argparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tillbook.llm.boilerplate import BoilerplateRules, remove_boilerplate
from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.lines import trim_line, text_or_empty
from tillbook.llm.near_duplicates import drop_near_duplicates
from tillbook.llm.queries import (
    TOXICITY_THRESHOLD,
    load_default_tokenizer,
    read_table,
    train_toxicity_model,
)
from tillbook.llm.rows import unique_column_name
from tillbook.llm.tokenizing import encode_and_decode
from tillbook.llm.toxicity import score_toxicity
from tillbook.session import build_session
from tillbook.sources import files
from tillbook.sources.scratch import materialize, scratch_scope

# Documents retaining a smaller fraction of characters after line dedup are treated as duplicate fragments.
MIN_RETENTION_RATIO = 1 / 3


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity model flags anywhere in their text, regardless of length.

    Null and empty texts are kept. Duplicate rows are kept or dropped together, extra columns pass
    through regardless of name, and empty input returns no rows.
    """
    score_col = unique_column_name(docs, "score")
    scored_df = score_toxicity(docs, train_toxicity_model(spark, data_dir), score_col)
    return scored_df.filter(col(score_col) < TOXICITY_THRESHOLD).drop(score_col)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines shared by many sources from all but their first document, and update `n_chars`.

    A document is dropped if it loses all its words or retains less than `MIN_RETENTION_RATIO` of
    its characters, since such fragments of a mirrored article would escape near-duplicate
    detection. Documents that had no words are unchanged. Long texts are cleaned in full and
    duplicate rows are treated identically. Extra columns pass through regardless of name, and
    empty input returns no rows.
    """
    removed_col, original_length_col = (
        unique_column_name(docs, name) for name in ("n_removed_lines", "chars_before")
    )
    with_length_df = docs.withColumn(original_length_col, length("text"))
    cleaned_df = remove_boilerplate(
        with_length_df, col("source"), BoilerplateRules(keep_first=True), removed_col
    )
    is_unchanged = col(removed_col) == 0
    if "n_chars" in docs.columns:
        n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
        cleaned_df = cleaned_df.withColumn("n_chars", n_chars)
    meets_min_retention = length(trim_line(col("text"))) >= MIN_RETENTION_RATIO * col(
        original_length_col
    )
    return cleaned_df.filter(is_unchanged | meets_min_retention).drop(
        removed_col, original_length_col
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate texts sharing 80% of their five-word shingles, keeping each group's lowest doc_id.

    Texts without words are all kept; other duplicate rows are kept once. Long texts are compared in
    full. Extra columns pass through regardless of name, and empty input returns no rows.
    """
    return drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item anywhere in their text, regardless of length.

    Null and empty texts are kept. Duplicate rows are kept or dropped together, extra columns pass
    through regardless of name, and empty input returns no rows.
    """
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's doc_id, token_ids, n_tokens and whether the tokens decode to its text.

    Null text is treated as empty and has no tokens; long texts are not truncated. Each input row,
    including duplicates, produces one output row. Extra columns are dropped, and empty input
    returns no rows.
    """
    return encode_and_decode(
        docs.select("doc_id", "text"), load_default_tokenizer()
    ).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == text_or_empty()).alias("decodes_to_text"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_copy),
    ("decontamination", drop_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents table in `data_dir`.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so
    losing an executor only reruns tasks of the current stage. Empty input returns no rows.
    """
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


def run_pipeline(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write each stage's output under `out_dir` and return the output directories by stage name.

    A stage is complete only once a marker in `out_dir/finished` points to its output, and is then
    skipped on reruns. An interrupted stage restarts in a new directory, so nothing is overwritten.
    Use a different `out_dir` for different input documents.
    """
    docs = read_table(spark, data_dir, "documents")
    stage_dirs = {}
    for name, stage in STAGES:
        marker_path = f"{out_dir}/finished/{name}"
        if not files.exists(spark, marker_path):
            attempt_dir = f"{name}/{uuid4().hex}"
            with scratch_scope(spark):
                stage(spark, docs, data_dir).write.parquet(f"{out_dir}/{attempt_dir}")
            files.publish_text(spark, f"{out_dir}/finished", name, attempt_dir)
        stage_dirs[name] = f"{out_dir}/{files.read_text(spark, marker_path)}"
        docs = spark.read.parquet(stage_dirs[name])
    return stage_dirs


def main(argv: list[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's document count and output directory."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into tokens for training."
    )
    parser.add_argument(
        "data_dir", help="holds the tables documents, labels and benchmark"
    )
    parser.add_argument("out_dir", help="receives the result of every stage")
    args = parser.parse_args(argv)
    spark = build_session()
    for name, stage_dir in run_pipeline(spark, args.data_dir, args.out_dir).items():
        print(name, spark.read.parquet(stage_dir).count(), stage_dir, sep="\t")


if __name__ == "__main__":
    main()
