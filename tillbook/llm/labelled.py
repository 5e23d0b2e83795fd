"""Size-limited sampling of labelled documents for classifier training."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from tillbook.operators.keyed import semi_join
from tillbook.sources.scratch import materialize


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of documents and bytes of text collected to the driver per label."""

    rows: int = 1500
    text_bytes: int = 6 << 20


def sample_labelled(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> tuple[pa.StringArray, np.ndarray]:
    """Sample distinct, non-empty, untruncated texts with their `labels` (doc_id, label).

    Documents are sampled in hash order, so the result doesn't depend on how the tables are
    partitioned. Labels other than 0 and 1, and labels with unmatched or null ids, are ignored.
    """
    matched_labels = semi_join(
        labels.select("doc_id", col("label").cast("int")), docs, ["doc_id"]
    )
    matched_labels = materialize(matched_labels.distinct())
    ids_per_label = (
        matched_labels.filter(col("label") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(limits.rows)
        for label in (0, 1)
    )
    candidates = materialize(
        docs.select("doc_id", "text")
        .join(broadcast(reduce(DataFrame.unionByName, ids_per_label)), "doc_id")
        .select("label", make_valid_utf8("text").alias("text"))
        .filter(col("text") != "")
        .distinct()
        .withColumn("draw", xxhash64("text", "label"))
    )
    selected_hashes = []
    for label in (0, 1):
        sizes = candidates.filter(col("label") == label).select(
            "draw", octet_length("text")
        )
        remaining_bytes = limits.text_bytes
        for row_hash, size in sizes.orderBy("draw").limit(limits.rows).collect():
            if size <= remaining_bytes:
                selected_hashes.append(row_hash)
                remaining_bytes -= size
    selected = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_hashes, pa.int64())})
    )
    sample = candidates.join(broadcast(selected), "draw").toArrow().sort_by("draw")
    return sample["text"].combine_chunks(), sample["label"].to_numpy()
