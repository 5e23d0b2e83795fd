"""Change the number or sizes of a corpus's shards with minimal data movement.

A shard is a list of Parquet files, and a document's size is its UTF-8 text length in bytes plus one.
Planning uses only per-file totals. Texts are never shuffled: each task reads a split of an
affected file and writes its rows directly to their target shards.
"""

import json
import re
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    shiftright,
    struct,
)
from pyspark.sql.types import StructType

from tillbook.llm.flow import Transfer, plan_transfers
from tillbook.llm.rows import MAX_BROADCAST_ROWS, unique_column_name
from tillbook.operators.ordered import with_preceding_sum
from tillbook.sources import files

MANIFEST = "layout.json"


class ShardFile(NamedTuple):
    """Metadata for one data file: URI, shard, row count and total document size."""

    path: str
    shard: int
    rows: int
    size: int


class Block(NamedTuple):
    """A byte or row range [`start`, `stop`) of a file and its target shard."""

    path: str
    shard: int
    start: int
    stop: int


@dataclass(frozen=True)
class Layout:
    """The schema and files of a sharded corpus. File order determines row order within a shard."""

    schema: StructType
    files: tuple[ShardFile, ...]

    def sizes(self) -> dict[int, int]:
        """Return the total size of each non-empty shard."""
        sizes = Counter()
        for file in self.files:
            sizes[file.shard] += file.size
        return dict(sizes)

    def even_capacities(self, num_shards: int) -> list[int]:
        """Return shard capacities that sum to the corpus size and differ by at most one byte."""
        base_size, remainder = divmod(sum(file.size for file in self.files), num_shards)
        return [base_size + (shard < remainder) for shard in range(num_shards)]


def document_size() -> Column:
    """Return the text length in bytes (0 if null), plus one for the trailing separator."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def compute_layout(
    df: DataFrame, shard_fn: Callable[[str], int] | None = None
) -> Layout:
    """Compute the layout of a DataFrame read from Parquet files that store all of its columns.

    `shard_fn` maps a file URI to its shard. By default, each file is its own shard, ordered by name.
    """
    path = df.metadataColumn("_metadata")["file_path"]
    file_stats = sorted(
        df.groupBy(path).agg(F.count("*"), F.sum(document_size())).collect()
    )
    shards = (
        count() if shard_fn is None else (shard_fn(uri) for uri, _, _ in file_stats)
    )
    shard_files = (
        ShardFile(uri, shard, n_rows, size)
        for (uri, n_rows, size), shard in zip(file_stats, shards)
    )
    return Layout(df.schema, tuple(shard_files))


def reshard(
    spark: SparkSession,
    layout: Layout,
    capacities: Sequence[int],
    output_dir: str,
    zones: Mapping[int, str] | None = None,
) -> Layout:
    """Redistribute `layout` into shards with the given `capacities`.

    See `plan_transfers` for `zones`.

    Files with at least one moved document are rewritten under `output_dir`, which must be unused.
    All other files stay in place, and no existing file is modified or deleted. The manifest is
    published to `output_dir` last, so an interrupted run leaves the old layout in effect.

    Documents are never split. Each is assigned to the block containing its midpoint, so a shard
    deviates from its planned size by at most half a document per block boundary. Every row,
    including null and duplicate rows, is assigned independently and retains all its columns.
    Identical texts may end up in different shards, because a group of duplicates can exceed a
    shard's capacity. An empty corpus produces a layout with no files.
    """
    transfers = plan_transfers(layout.sizes(), capacities, zones)
    blocks = _to_row_blocks(spark, layout, _plan_byte_blocks(layout, transfers))
    shard_by_path = {file.path: file.shard for file in layout.files}
    affected_paths = {
        block.path for block in blocks if block.shard != shard_by_path[block.path]
    }
    shard_files = [file for file in layout.files if file.path not in affected_paths]
    if affected_paths:
        blocks_to_write = [block for block in blocks if block.path in affected_paths]
        shard_files += _write_blocks(
            spark, layout.schema, blocks_to_write, f"{output_dir}/files"
        )
    manifest = {"schema": layout.schema.jsonValue(), "files": shard_files}
    files.publish_text(spark, output_dir, MANIFEST, json.dumps(manifest))
    return Layout(layout.schema, tuple(shard_files))


def load_layout(spark: SparkSession, layout_dir: str) -> Layout:
    """Load the layout from the manifest that `reshard` published in `layout_dir`."""
    manifest = json.loads(files.read_text(spark, f"{layout_dir}/{MANIFEST}"))
    shard_files = tuple(ShardFile(*file) for file in manifest["files"])
    return Layout(StructType.fromJson(manifest["schema"]), shard_files)


def read_shards(spark: SparkSession, layout: Layout) -> DataFrame:
    """Read all documents, adding `shard` and `slot` (a contiguous, zero-based index in the shard).

    Stored columns with these names are overwritten.
    """
    row_counts, slot_ranges = Counter(), []
    for file in layout.files:
        start = row_counts[file.shard]
        row_counts[file.shard] += file.rows
        slot_ranges.append(Block(file.path, file.shard, start, row_counts[file.shard]))
    df, row_col, block_col = _join_blocks(spark, layout.schema, slot_ranges)
    shard_columns = {
        "shard": col(block_col)["shard"],
        "slot": col(block_col)["start"] + col(row_col),
    }
    return df.withColumns(shard_columns).drop(row_col, block_col)


def _plan_byte_blocks(layout: Layout, transfers: Iterable[Transfer]) -> list[Block]:
    """Map each source shard's transfers to byte ranges of its files.

    Data that stays in its shard is allocated first, so that it occupies whole files.
    """
    pending = defaultdict(deque)
    for transfer in sorted(transfers, key=lambda t: (t.target != t.source, t.target)):
        pending[transfer.source].append(transfer)
    blocks = []
    for file in layout.files:
        start = 0
        while start < file.size:
            transfer = pending[file.shard].popleft()
            block_size = min(transfer.size, file.size - start)
            blocks.append(Block(file.path, transfer.target, start, start + block_size))
            start += block_size
            if block_size < transfer.size:
                pending[file.shard].appendleft(
                    transfer._replace(size=transfer.size - block_size)
                )
    return blocks


def _to_row_blocks(
    spark: SparkSession, layout: Layout, blocks: list[Block]
) -> list[Block]:
    """Convert byte ranges to row ranges. Only files with multiple blocks are read."""
    block_counts = Counter(block.path for block in blocks)
    row_counts = {file.path: file.rows for file in layout.files}
    whole_file_blocks = [
        b._replace(stop=row_counts[b.path]) for b in blocks if block_counts[b.path] == 1
    ]
    partial_blocks = [block for block in blocks if block_counts[block.path] > 1]
    if not partial_blocks:
        return whole_file_blocks
    df = _read(spark, layout.schema, partial_blocks)
    metadata = df.metadataColumn("_metadata")
    sizes = df.select(metadata["file_path"], metadata["row_index"], document_size())
    offsets = with_preceding_sum(
        sizes.toDF("file", "row", "size"), ["file"], ["row"], "size", "offset"
    )
    midpoint = col("offset") + shiftright("size", 1)
    in_block = (col("file") == col("path")) & midpoint.between(
        col("start"), col("stop") - 1
    )
    row_ranges = (
        offsets.join(_build_block_table(spark, partial_blocks), in_block)
        .groupBy("path", "shard")
        .agg(F.min("row"), F.max("row") + 1)
    )
    return whole_file_blocks + [Block(*row) for row in row_ranges.collect()]


def _write_blocks(
    spark: SparkSession, schema: StructType, blocks: list[Block], output_dir: str
) -> tuple[ShardFile, ...]:
    """Write the rows in `blocks` to `output_dir`, partitioned by shard."""
    df, row_col, block_col = _join_blocks(spark, schema, blocks)
    shard_col = unique_column_name(df, "shard")
    (
        df.filter(
            col(row_col).between(col(block_col)["start"], col(block_col)["stop"] - 1)
        )
        .withColumn(shard_col, col(block_col)["shard"])
        .sortWithinPartitions(shard_col, col(block_col)["path"], row_col)
        .drop(row_col, block_col)
        .write.partitionBy(shard_col)
        .parquet(output_dir)
    )
    written_df = spark.read.schema(schema).parquet(output_dir, recursiveFileLookup=True)
    return compute_layout(
        written_df, lambda uri: int(uri.split("/")[-2].partition("=")[2])
    ).files


def _join_blocks(
    spark: SparkSession, schema: StructType, blocks: list[Block]
) -> tuple[DataFrame, str, str]:
    """Join rows to their file's blocks. Return the result and its row index and block column names."""
    df = _read(spark, schema, blocks)
    path_col, row_col, block_col = (
        unique_column_name(df, name) for name in ("path", "row", "block")
    )
    null_metadata = expr("CAST(NULL AS struct<file_path: string, row_index: bigint>)")
    metadata = df.metadataColumn("_metadata") if blocks else null_metadata
    indexed_df = df.withColumns(
        {path_col: metadata["file_path"], row_col: metadata["row_index"]}
    )
    blocks_df = _build_block_table(spark, blocks).select(struct("*").alias(block_col))
    return (
        indexed_df.join(blocks_df, col(path_col) == col(block_col)["path"]).drop(
            path_col
        ),
        row_col,
        block_col,
    )


def _read(spark: SparkSession, schema: StructType, blocks: list[Block]) -> DataFrame:
    uris = sorted({block.path for block in blocks})
    paths = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(uri)) for uri in uris]
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else spark.createDataFrame([], schema)
    )


def _build_block_table(spark: SparkSession, blocks: list[Block]) -> DataFrame:
    df = spark.createDataFrame(blocks, "path string, shard int, start long, stop long")
    return broadcast(df) if len(blocks) <= MAX_BROADCAST_ROWS else df
