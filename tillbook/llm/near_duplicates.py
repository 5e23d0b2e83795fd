"""Cluster near-duplicate documents with MinHash LSH, avoiding all-pairs comparison within buckets.

1. Documents with identical shingle sets are collapsed into one node.
2. Each bucket forms a star graph centred on its smallest set; only these edges are candidates.
3. Candidates are verified on the full sets, and matches are merged into connected components.
4. A star misses a match between two members that are both dissimilar to its centre, so buckets that
   still span several components get an exact search by prefix filtering: similar sets must share
   one of their rarest shingles (Xiao et al., 2008), and stars are built for those shingles too.
5. The exact search is iterative and merges components between passes. Members of a shingle's
   largest component are never compared with each other, so once most of a cluster is connected,
   each additional member has constant cost.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    bit_xor,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    lead,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tillbook.llm.minhash import Similarity, shingle_columns, sketch_columns
from tillbook.llm.rows import (
    ROW_KEY,
    broadcast_if_small,
    join_on_row_key,
    row_key_columns,
)
from tillbook.llm.tasks import map_texts
from tillbook.operators.graphs import connected_components
from tillbook.operators.keyed import first_row_per_key, lookup_join, semi_join
from tillbook.sources.scratch import materialize, materialize_with_metrics

# The exact search starts by sampling about this many centres per shingle. The sample grows slowly
# after a pass that finds matches, since merging reduces the remaining work, and quickly otherwise.
FIRST_CENTRES = 8
GROWTH_AFTER_LINKS = 4
GROWTH_WITHOUT_LINKS = 64
# Approximate rows per side in each tile of the join between a shingle's centres and members.
TILE_ROWS = 1024
# Broadcast up to this many candidate edges to avoid shuffling the shingle sets.
BROADCAST_EDGES = 100_000
# Number of 64-bit words in each shingle set's parity bitmap.
PARITY_WORDS = 8


def group_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns `ROW_KEY`, n_shingles, component_id (the lowest doc_id in the component) and kept
    (whether doc_id equals component_id). Texts that are null or have no words match nothing, and
    very long texts are compared on all their shingles. Each row is matched on its own text, even if
    its id is null or duplicated; a null id is kept only if its component has no non-null id. Other
    columns are ignored, and empty input produces no rows.
    """
    sketches = map_texts(
        docs.select(*row_key_columns(), "text"),
        partial(sketch_columns, similarity),
        "n_shingles long, digest binary, buckets array<long>",
    )
    rows = materialize(
        sketches.drop("text").withColumn("node", monotonically_increasing_id())
    )
    non_empty = rows.filter("n_shingles > 0").withColumn("nameless", isnull("doc_id"))
    nodes = materialize(
        first_row_per_key(non_empty, ["digest"], ["nameless", "doc_id", "node"])
    )

    matched = lookup_join(
        _find_components(docs, nodes, similarity),
        nodes.drop("buckets"),
        ["node"],
        "inner",
    )
    min_id_by_component = matched.groupBy("component").agg(
        F.min("doc_id").alias("lowest")
    )
    min_id_by_node = lookup_join(
        matched.select("node", "component"), min_id_by_component, ["component"]
    )
    min_id_by_digest = lookup_join(nodes, min_id_by_node, ["node"]).select(
        "digest", coalesce("lowest", "doc_id").alias("lowest")
    )
    component_id = coalesce("lowest", "doc_id")
    return lookup_join(rows, min_id_by_digest, ["digest"]).select(
        *ROW_KEY,
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows that `group_near_duplicates` keeps, unchanged, with repeated rows deduplicated."""
    duplicates = materialize(
        group_near_duplicates(docs, similarity)
        .filter("n_shingles > 0")
        .groupBy(*ROW_KEY, "kept")
        .count()
        .filter("NOT kept OR count > 1")
    )
    unique_docs = join_on_row_key(
        docs, broadcast_if_small(duplicates.select(*ROW_KEY)), "left_anti"
    )
    repeated_keys = duplicates.filter("kept").select(*ROW_KEY)
    if repeated_keys.isEmpty():
        return unique_docs
    repeated_docs = join_on_row_key(
        docs, broadcast_if_small(repeated_keys), "left_semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _find_components(
    docs: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the `component` of each `node` that has at least one match."""
    star_edges = _build_star_edges(nodes)
    sets = _candidate_shingle_sets(docs, nodes, star_edges, similarity)
    size_filter = 100 * col("centre_size") >= similarity.percent * col("n_shingles")
    matches = _verify_edges(
        star_edges.filter(size_filter).select("centre", "node"), sets, similarity
    )
    labels = _label_components(matches)

    split_buckets = (
        _with_component(
            star_edges.filter("members > 2").select("bucket", "node"), labels
        )
        .groupBy("bucket")
        .agg((F.min("component") != F.max("component")).alias("is_split"))
        .filter("is_split")
    )
    unresolved = lookup_join(
        star_edges, split_buckets.select("bucket"), ["bucket"], "inner"
    ).select("node")
    entries = _prefix_shingles(sets, materialize(unresolved.distinct()), similarity)
    entry_columns = entries.columns
    n_centres = FIRST_CENTRES
    while (entries := _unresolved_entries(entries, labels)) is not None:
        entries = _with_centres(entries, n_centres)
        matches = _verify_edges(
            _filter_candidate_edges(meetings(entries), similarity), sets, similarity
        )
        if matches.isEmpty():
            n_centres *= GROWTH_WITHOUT_LINKS
        else:
            labels = _label_components(matches.union(labels))
            n_centres = n_centres * GROWTH_AFTER_LINKS
        entries = entries.filter("NOT is_centre AND share < 1")
        if entries.filter("is_outsider").isEmpty():
            break
        entries = entries.select(*entry_columns)
    return labels


def _build_star_edges(nodes: DataFrame) -> DataFrame:
    """Pair each non-centre member of a bucket with the bucket's `centre` and `centre_size`.

    The smallest set is the best centre: among texts that share a passage, it has the least unique
    content.
    """
    members = nodes.select("node", "n_shingles", explode("buckets").alias("bucket"))
    rank = shiftleft("n_shingles", 31) + pmod(xxhash64("node"), 1 << 31)
    centres = (
        members.groupBy("bucket")
        .agg(
            min_by("node", rank).alias("centre"),
            F.min("n_shingles").alias("centre_size"),
            count("*").alias("members"),
        )
        .filter("members > 1")
    )
    return materialize(
        lookup_join(members, centres, ["bucket"], "inner").filter("node != centre")
    )


def _candidate_shingle_sets(
    docs: DataFrame, nodes: DataFrame, star_edges: DataFrame, similarity: Similarity
) -> DataFrame:
    """Recompute `shingles` only for the nodes that share a bucket with another node."""
    endpoints = star_edges.select(explode(array("node", "centre")).alias("node"))
    candidates = materialize(
        semi_join(nodes.select("node", *ROW_KEY), endpoints, ["node"])
    )
    texts = join_on_row_key(
        docs.select("doc_id", "text"), broadcast_if_small(candidates), "inner"
    )
    unique_texts = texts.select("node", "text").dropDuplicates(["node"])
    sets = map_texts(
        unique_texts, partial(shingle_columns, similarity), "shingles array<long>"
    )
    return materialize(sets.drop("text"))


def _verify_edges(
    edges: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the distinct (centre, node) edges whose exact Jaccard similarity meets the threshold."""
    edges, metrics = materialize_with_metrics(edges.distinct(), count=count("*"))
    if not metrics["count"]:
        return edges.limit(0)
    if metrics["count"] <= BROADCAST_EDGES:
        edges = broadcast(edges)
    centres = sets.toDF("centre", "centre_shingles")
    centres = lookup_join(centres, edges.select("centre"), ["centre"], "left_semi")
    pairs = lookup_join(sets.join(edges, "node"), centres, ["centre"], "inner")
    overlap = F.size(array_intersect("shingles", "centre_shingles")).cast("long")
    total_size = F.size("shingles").cast("long") + F.size("centre_shingles")
    is_similar = (100 + similarity.percent) * overlap >= similarity.percent * total_size
    return materialize(pairs.filter(is_similar).select("centre", "node"))


def _label_components(pairs: DataFrame) -> DataFrame:
    """Label each `node` in `pairs` with its connected `component`, identified by one of its nodes."""
    edges = pairs.select(*(col(name).cast("string") for name in pairs.columns)).toDF(
        "a", "b"
    )
    labels = connected_components(edges)
    return labels.select(*(col(name).cast("long") for name in ("node", "component")))


def _with_component(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return lookup_join(rows, labels, ["node"]).withColumn(
        "component", coalesce("component", "node")
    )


def _prefix_shingles(
    sets: DataFrame, unresolved: DataFrame, similarity: Similarity
) -> DataFrame:
    """Build the prefix filter entries for the unresolved nodes.

    Each row has a `node`, its set `size`, a `shingle` that could be the rarest one it shares with a
    similar set, and `reach`, the maximum size of that set.

    The `unshared` shingles, which occur in no other unresolved node, are the rarest and need no
    row; for most nodes they fill the whole prefix. Every other shingle flips a bit in `parities`.
    Shingles that occur in exactly the same nodes, such as those of a common passage or form field,
    would generate the same pairs repeatedly, so they share one key and only the last gets a row.
    """
    size = F.size("shingles").cast("long")
    shingle = explode("shingles")
    shingles = sets.join(broadcast_if_small(unresolved), "node")
    shingles = shingles.select("node", size.alias("size"), shingle.alias("shingle"))
    shingle_aggs = count("*").alias("count"), bit_xor(xxhash64("node")).alias("holders")
    shared_shingles = shingles.groupBy("shingle").agg(*shingle_aggs).filter("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(
        desc("count"), "holders", "shingle"
    )
    max_overlap = row_number().over(frequency_window).cast("long")
    max_total_size = _integer_divide(
        (100 + similarity.percent) * max_overlap, similarity.percent
    )
    node_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    word_index = pmod(shiftright("shingle", 6), PARITY_WORDS)
    bit_mask = expr("shiftleft(1L, int(shingle & 63))")
    parities = (
        bit_xor(when(word_index == i, bit_mask).otherwise(0))
        for i in range(PARITY_WORDS)
    )
    entries = lookup_join(shingles, shared_shingles, ["shingle"], "inner").select(
        "node",
        "size",
        col("holders").alias("shingle"),
        lead("holders").over(frequency_window).alias("next"),
        (max_total_size - col("size")).alias("reach"),
        (col("size") - count("*").over(node_window)).alias("unshared"),
        array(*(parity.over(node_window) for parity in parities)).alias("parities"),
    )
    prefix_entries = entries.filter(
        100 * col("reach") >= similarity.percent * col("size")
    )
    return materialize(prefix_entries.filter("NOT shingle <=> next").drop("next"))


def _unresolved_entries(entries: DataFrame, labels: DataFrame) -> DataFrame | None:
    """Return the entries that could still connect two components, or None if there are none.

    Such an edge needs an endpoint outside its shingle's largest component (`is_outsider`), so a
    large cluster of duplicates is never compared with itself. The `plainest` column identifies the
    node with the least unique content, which is the most likely to match many outsiders at once.
    """
    labelled = _with_component(entries, labels)
    min_size = F.min("size").alias("size")
    max_reach = F.max("reach").alias("reach")
    best_centre = F.max(struct(col("reach") - col("size"), "node")).alias("plainest")
    shingle_stats = (
        labelled.groupBy("shingle", "component")
        .agg(count("*").alias("members"), min_size, max_reach, best_centre)
        .groupBy("shingle")
        .agg(
            F.max(struct("members", "component"))["component"].alias("largest"),
            F.sum("members").alias("members"),
            (F.sum("members") - F.max("members")).alias("outsiders"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            F.max("plainest")["node"].alias("plainest"),
        )
        .filter("outsiders > 0")
    )
    unresolved, metrics = materialize_with_metrics(
        lookup_join(labelled, shingle_stats, ["shingle"], "inner")
        .filter("least_size <= reach AND size <= most_reach")
        .withColumn("is_outsider", col("component") != col("largest")),
        outsiders=count_if("is_outsider"),
    )
    return unresolved if metrics["outsiders"] else None


def _with_centres(entries: DataFrame, n_centres: int) -> DataFrame:
    """Sample about `n_centres` entries per shingle as centres, or more if it has few outsiders.

    `share` is the sampling fraction. When it reaches 1, only the outsiders become centres, which is
    enough to fully resolve the shingle.
    """
    fraction = greatest(
        float(n_centres) / col("members"), FIRST_CENTRES / col("outsiders")
    )
    sample_key = pmod(xxhash64("node", "shingle", lit(n_centres)), 1 << 30) / (1 << 30)
    is_sampled = (sample_key < col("share")) | (col("node") == col("plainest"))
    is_centre = when(col("share") < 1, is_sampled).otherwise(col("is_outsider"))
    with_fraction = entries.withColumn("share", least(fraction, lit(1.0)))
    return with_fraction.withColumn("is_centre", is_centre)


def meetings(entries: DataFrame) -> DataFrame:
    """Join each entry to every centre (`hub`) of its shingle, if at least one is an outsider.

    The join key is salted into tiles to spread skewed shingles across tasks.
    """
    from_outside = col("from_outside")
    members = col("members")
    outsiders = col("outsiders")
    n_hubs = col("share") * when(from_outside, outsiders).otherwise(members - outsiders)
    row_counts = {
        "hub_tile": n_hubs,
        "spoke_tile": when(from_outside, members).otherwise(outsiders),
    }

    def assign_tiles(rows: DataFrame, salt_col: str, explode_col: str) -> DataFrame:
        n_salts, n_replicas = (
            ceil(row_counts[side] / TILE_ROWS) for side in (salt_col, explode_col)
        )
        salted = rows.withColumn(salt_col, pmod(xxhash64("node"), n_salts))
        return salted.withColumn(explode_col, explode(sequence(lit(0), n_replicas - 1)))

    join_keys = ["shingle", "from_outside", *row_counts]
    centres = entries.filter("is_centre").withColumn("from_outside", col("is_outsider"))
    hub = struct("node", "component", "size", "reach", "unshared", "parities").alias(
        "hub"
    )
    sides = expr("IF(is_outsider AND NOT is_centre, array(true, false), array(true))")
    spokes = assign_tiles(
        entries.withColumn("from_outside", explode(sides)), "spoke_tile", "hub_tile"
    )
    hubs = assign_tiles(centres, "hub_tile", "spoke_tile").select(*join_keys, hub)
    return lookup_join(spokes, hubs, join_keys, "inner")


def _filter_candidate_edges(pairs: DataFrame, similarity: Similarity) -> DataFrame:
    """Filter the pairs from `meetings` to the (centre, node) edges that could be new matches.

    The symmetric difference of two sets is at least the number of their unshared shingles plus the
    number of differing parity bits.
    """
    parity_diffs = (
        expr(f"hub.parities[{i}] ^ parities[{i}]") for i in range(PARITY_WORDS)
    )
    min_distance = sum(
        map(bit_count, parity_diffs), col("hub.unshared") + col("unshared")
    )
    scaled_max_distance = (100 - similarity.percent) * (col("hub.size") + col("size"))
    return (
        pairs.filter(
            "hub.component != component AND hub.size <= reach AND size <= hub.reach"
        )
        .filter((100 + similarity.percent) * min_distance <= scaled_max_distance)
        .select(least("hub.node", "node").alias("centre"), greatest("hub.node", "node"))
        .toDF("centre", "node")
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
