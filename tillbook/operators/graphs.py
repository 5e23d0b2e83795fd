"""Graph algorithms on DataFrames that converge in a logarithmic number of iterations."""

import sys
from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from tillbook.operators.keyed import lookup_join
from tillbook.sources.scratch import materialize

# Pickle this module's helpers by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of edges that a task holds in memory at once.
CHUNK_EDGES = 1_000_000


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Label each `node` in the string edge list (a, b) with its connected `component`.

    A component's label is one of its nodes. Each iteration merges every node into the lowest-hash
    node it is connected to within any chunk of edges. This is at least as effective as randomised
    contraction (Bögeholz, Brand and Todor, 2020), which removes a constant fraction of the nodes
    for any topology. Chunks are full and range-partitioned by key, so most nodes are removed.
    """
    contractions = []
    edges = _deduplicate_edges(edges)
    while edge_count := edges.count():
        seed = lit(len(contractions))
        partitioned = edges.repartitionByRange("a", "b").coalesce(
            ceil(edge_count / chunk_edges)
        )
        ranked = partitioned.select(
            "a",
            "b",
            xxhash64("a", seed).alias("a_rank"),
            xxhash64("b", seed).alias("b_rank"),
        )
        local_labels = ranked.mapInPandas(
            partial(_merge_chunks, chunk_edges=chunk_edges),
            "node string, rank bigint, lowest string",
        )
        representative = F.min(struct("rank", "lowest"))["lowest"]
        contraction = materialize(
            local_labels.groupBy("node").agg(representative.alias("component"))
        )
        contractions.append(contraction)
        edges = _deduplicate_edges(
            _relabel(_relabel(edges, "a", contraction), "b", contraction)
        )

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for previous_contraction in reversed(contractions):
        labels = _relabel(previous_contraction, "component", labels)
    return labels


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of each `node` in a forest of (node, parent) edges.

    Uses pointer jumping: each iteration replaces a node's ancestor with that ancestor's ancestor,
    doubling the distance covered.
    """
    paths = edges.select(
        "node",
        col("parent").alias("root"),
        lit(1).alias("depth"),
        lit(True).alias("open"),
    )
    while True:
        ancestor_paths = paths.select(
            col("node").alias("root"), struct("root", "depth", "open").alias("beyond")
        )
        extended_paths = lookup_join(
            paths.where("open"), ancestor_paths, ["root"]
        ).select(
            "node",
            coalesce("beyond.root", "root").alias("root"),
            (col("depth") + coalesce("beyond.depth", lit(0))).alias("depth"),
            coalesce("beyond.open", lit(False)).alias("open"),
        )
        paths = materialize(paths.where(~col("open")).unionByName(extended_paths))
        if paths.where("open").isEmpty():
            return paths.drop("open")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges, drop self-loops and materialize the result."""
    normalized = edges.select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
    return materialize(normalized.where(col("a") != col("b")).distinct())


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = lookup_join(df, labels.toDF("node", "label"), {"node": col(column)})
    return joined.withColumn(column, coalesce("label", column)).drop("label")


def _merge_chunks(
    batches: Iterator[pd.DataFrame], chunk_edges: int
) -> Iterator[pd.DataFrame]:
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        for start in range(0, len(batch), chunk_edges):
            buffer.append(batch.iloc[start : start + chunk_edges])
            if sum(map(len, buffer)) >= chunk_edges:
                yield _merge_chunk(pd.concat(buffer))
                buffer = []
    if buffer:
        yield _merge_chunk(pd.concat(buffer))


def _merge_chunk(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node to the lowest-ranked node it connects to within the chunk, using union-find."""
    endpoints = np.concatenate([edges["a"], edges["b"]])
    ranks = np.concatenate([edges["a_rank"], edges["b_rank"]])
    nodes = (
        pd.DataFrame({"node": endpoints, "rank": ranks})
        .drop_duplicates("node")
        .sort_values("rank")
    )
    a, b = np.split(pd.Index(nodes["node"]).get_indexer(endpoints), 2)
    parent = np.arange(len(nodes))
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    node_ids = nodes["node"].to_numpy()
    ranks = nodes["rank"].to_numpy()
    return pd.DataFrame(
        {"node": node_ids, "rank": ranks[parent], "lowest": node_ids[parent]}
    )
