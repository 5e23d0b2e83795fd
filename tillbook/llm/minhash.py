"""Compute shingle sets and LSH buckets using one-permutation hashing with optimal densification.

Follows Shrivastava (2017). A single hash function orders all shingles, and its range is split into
bins whose minimum values form the signature. Each empty bin probes the others in its own fixed
random order and copies the value of the first non-empty one.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillbook.llm.tasks import Columns
from tillbook.llm.words import (
    TokenizedTexts,
    to_list_array,
    mix_hashes,
    lengths_to_offsets,
    hash_windows,
)


@dataclass(frozen=True)
class Similarity:
    """Shingle size, Jaccard similarity threshold and LSH banding parameters.

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `percent` percent. A signature has `bands` bands of `band_rows` bins each. With the
    defaults, the false negative rate for a pair at the threshold is about five in a million.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 6


def shingle_sets(texts: pa.StringArray, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    words = TokenizedTexts.split(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text's shingle doesn't extend into the next text.
    pad_positions = np.repeat(words.offsets[1:], width - 1)
    shingles = hash_windows(np.insert(words.hashes(), pad_positions, 0), width)
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    sorted_shingles = (
        np.sort(shingles[i : i + n]) for i, n in zip(starts.tolist(), counts.tolist())
    )
    return [hashes[_differs_from_previous(hashes)] for hashes in sorted_shingles]


def shingle_columns(similarity: Similarity, texts: pa.StringArray) -> Columns:
    """Return each text's shingle hashes as a single `shingles` column."""
    sets = shingle_sets(texts, similarity.shingle_words)
    return [
        to_list_array(
            np.concatenate(sets).view(np.int64),
            lengths_to_offsets(list(map(len, sets))),
        )
    ]


def sketch_columns(similarity: Similarity, texts: pa.StringArray) -> Columns:
    """Return the size, 128-bit digest and per-band LSH buckets of each text's shingle set."""
    sets = shingle_sets(texts, similarity.shingle_words)
    n_bins = similarity.bands * similarity.band_rows
    salted = mix_hashes(
        compute_signatures(sets, n_bins)
        + mix_hashes(np.arange(n_bins, dtype=np.uint64))
    )
    buckets = salted.reshape(-1, similarity.band_rows).sum(axis=1).view(np.int64)
    return (
        np.array(list(map(len, sets)), np.int64),
        pa.array(
            [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in sets], pa.binary()
        ),
        to_list_array(buckets, np.arange(len(sets) + 1) * similarity.bands),
    )


def compute_signatures(sets: list[np.ndarray], n_bins: int) -> np.ndarray:
    """Compute a MinHash signature of `n_bins` values for each sorted set.

    The fraction of positions at which two signatures agree estimates their Jaccard similarity.
    """
    hashes = np.concatenate(sets)
    flat_bins = np.repeat(np.arange(len(sets)) * n_bins, list(map(len, sets)))
    flat_bins += (((hashes >> 32) * np.uint64(n_bins)) >> 32).view(np.int64)
    min_indices = np.flatnonzero(_differs_from_previous(flat_bins))
    values = np.zeros((len(sets), n_bins), np.uint64)
    filled = np.zeros((len(sets), n_bins), bool)
    values.ravel()[flat_bins[min_indices]] = hashes[min_indices]
    filled.ravel()[flat_bins[min_indices]] = True

    # probes[i] is bin i's probe sequence, starting with itself; probe_ranks[j, i] is j's index in it.
    sort_keys = mix_hashes(np.arange(1, n_bins * n_bins + 1, dtype=np.uint64)).reshape(
        n_bins, n_bins
    )
    np.fill_diagonal(sort_keys, 0)
    probes = sort_keys.argsort(axis=1)
    probe_ranks = probes.argsort(axis=1).T.astype(np.min_scalar_type(n_bins), order="C")
    first_filled = np.array(
        [probe_ranks[mask].min(axis=0, initial=n_bins - 1) for mask in filled]
    )
    return np.take_along_axis(values, probes[np.arange(n_bins), first_filled], axis=1)


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs
