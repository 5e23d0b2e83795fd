"""Find pairs of binary vectors within Hamming distance two using PartEnum (Arasu et al., 2006).

The dimensions are partitioned into groups, and each group into parts. Any two close vectors have a
group in which only a few parts differ. Each vector gets one signature for every way of omitting
that many parts from a group, so close vectors are guaranteed to share a signature. Vectors with the
same signature differ within that group only in the omitted parts, so the number of such vectors is
bounded by the number of dimensions, regardless of table size.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bit_count,
    col,
    explode_outer,
    expr,
    lit,
    pmod,
    size,
    xxhash64,
)

from tillbook.operators.keyed import lookup_join

MAX_HAMMING_DISTANCE = 2


@dataclass(frozen=True)
class PartEnum:
    """A signature scheme that assigns dimensions round-robin to `groups` groups of `parts` parts.

    More parts and fewer groups give more signatures and fewer false positives. The final pairs are
    the same for any setting.
    """

    groups: int = 1
    parts: int = 8

    def __post_init__(self) -> None:
        if self.groups < 1 or self.parts <= MAX_HAMMING_DISTANCE // self.groups:
            raise ValueError("every signature must keep at least one part")

    def projections(self) -> list[tuple[int, ...]]:
        """Return the part indices included in each signature, numbered across all groups."""
        subset_size = self.parts - MAX_HAMMING_DISTANCE // self.groups
        starts = range(0, self.groups * self.parts, self.parts)
        return [
            subset
            for i in starts
            for subset in combinations(range(i, i + self.parts), subset_size)
        ]


def find_close_pairs(vectors: DataFrame, scheme: PartEnum = PartEnum()) -> DataFrame:
    """Return the distinct pairs of materialized `vectors` that differ in one or two dimensions.

    In the input, `vector` is an id and `ones` lists its set dimensions, ordered consistently across
    vectors. The output has the ids `a` and `b`, and the differing dimensions `only_a` and `only_b`.
    """
    pairs = find_candidate_pairs(vectors, scheme).filter(
        bit_count("parity") <= MAX_HAMMING_DISTANCE
    )
    pairs = pairs.select("a", "b").distinct()
    for side in "ab":
        side_vectors = vectors.select(
            col("vector").alias(side), col("ones").alias(f"ones_{side}")
        )
        pairs = lookup_join(pairs, side_vectors, [side], "inner")
    return pairs.select(
        "a",
        "b",
        array_except("ones_a", "ones_b").alias("only_a"),
        array_except("ones_b", "ones_a").alias("only_b"),
    ).filter(size("only_a") + size("only_b") <= MAX_HAMMING_DISTANCE)


def find_candidate_pairs(vectors: DataFrame, scheme: PartEnum) -> DataFrame:
    """Self-join on signature, returning one (a, b) row per signature that two vectors share.

    The bit count of `parity` is a lower bound on their Hamming distance, which prunes most false
    positives before the full vectors are joined back.
    """
    signatures = _compute_signatures(vectors, scheme)
    left, right = (
        signatures.toDF(side, f"parity_{side}", "signature") for side in "ab"
    )
    parity = col("parity_a").bitwiseXOR(col("parity_b"))
    return (
        left.join(right, "signature")
        .filter("a < b")
        .select("a", "b", parity.alias("parity"))
    )


def _compute_signatures(vectors: DataFrame, scheme: PartEnum) -> DataFrame:
    n_parts = scheme.groups * scheme.parts

    def hash_part(part_id: int) -> Column:
        return xxhash64(F.filter("ones", lambda dim: pmod(dim, n_parts) == part_id))

    signatures = (
        xxhash64(lit(projection_id), *(f"part_{part_id}" for part_id in part_ids))
        for projection_id, part_ids in enumerate(scheme.projections())
    )
    parity = expr(
        "aggregate(ones, 0L, (bits, one) -> bits ^ shiftleft(1L, hash(one) & 63))"
    )
    part_hashes = {f"part_{part_id}": hash_part(part_id) for part_id in range(n_parts)}
    hashed = vectors.withColumns({**part_hashes, "parity": parity})
    return hashed.select("vector", "parity", explode_outer(array(*signatures)))
