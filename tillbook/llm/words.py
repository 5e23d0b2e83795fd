"""Vectorized word tokenization and n-gram hashing on flat arrays, with no per-word Python code."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Punctuation to strip from the start and end of a word.
PUNCTUATION = "!\"#&'()*,-./:;?@[\\]_`{|}~¡¿«»‘’‚“”„–—…"

# The constants of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded words of a batch of texts.

    `spellings` is the vocabulary, and text `i` consists of the words
    `spellings[codes[offsets[i]:offsets[i + 1]]]`. Anything that depends only on the word itself is
    computed once per vocabulary entry.
    """

    spellings: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.StringArray) -> Self:
        """Split texts on ASCII whitespace (space, and tab through carriage return)."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.values.dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()
        words = cls(encoded.dictionary, codes.astype(np.intp), offsets.astype(np.intp))
        return words.respelled(words.spellings)

    def respelled(self, vocab: pa.StringArray) -> Self:
        """Return a copy with the vocabulary replaced by `vocab`, dropping words that become empty."""
        is_empty = pc.binary_length(vocab).to_numpy() == 0
        if not is_empty.any():
            return type(self)(vocab, self.codes, self.offsets)
        dropped_indices = np.flatnonzero(is_empty[self.codes])
        offsets = self.offsets - np.searchsorted(dropped_indices, self.offsets)
        return type(self)(vocab, np.delete(self.codes, dropped_indices), offsets)

    def resplit(self, vocab: pa.StringArray) -> Self:
        """Replace each word with its entry in `vocab`, split on whitespace into zero or more words."""
        subwords = self.split(vocab)
        counts = subwords.lengths[self.codes]
        offsets = lengths_to_offsets(counts)
        indices = np.repeat(
            subwords.offsets[self.codes] - offsets[:-1], counts
        ) + np.arange(offsets[-1])
        return type(self)(
            subwords.spellings, subwords.codes[indices], offsets[self.offsets]
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word."""
        return hash_strings(self.spellings)[self.codes]


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` values at each position, truncated at the array's end."""
    combined = hashes.copy()
    for step in range(1, width):
        combined *= _GOLDEN_RATIO_64
        combined[:-step] += hashes[step:]
    return mix_hashes(combined)


def hash_character_ngrams(
    strings: pa.StringArray, widths: tuple[int, ...], num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the character n-grams of each string, after padding it with a space on both sides.

    Returns a matrix with one row per width and one column per character, and each string's column
    offset. Each entry is the bucket of the n-gram starting at that character, or 0 if the n-gram
    would extend past the end of the padded string.
    """
    padded = pc.binary_join_element_wise("", strings.cast(pa.string()), "", " ")
    code_points, offsets = flatten_code_points(padded)
    char_hashes = mix_hashes(code_points.astype(np.uint64))
    remaining = remaining_in_segment(offsets)
    rows = [
        hash_to_bucket(hash_windows(char_hashes, n), num_buckets) * (remaining >= n)
        for n in widths
    ]
    return np.stack(rows), offsets


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map hashes to buckets 1 to `num_buckets` - 1. Bucket 0 is reserved for missing features."""
    return (((hashes >> 32) * np.uint64(num_buckets - 1)) >> 32).astype(np.intp) + 1


def flatten_code_points(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings, and each string's offset into them."""
    text = flatten_string_bytes(strings)[0].tobytes().decode()
    lengths = pc.utf8_length(strings).to_numpy()
    return np.frombuffer(text.encode("utf-32-le"), np.uint32), lengths_to_offsets(
        lengths
    )


def flatten_string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings, and each string's offset into them."""
    _, offset_buffer, data = (binary := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def remaining_in_segment(offsets: np.ndarray) -> np.ndarray:
    """Return the number of elements left in the segment at each position, including that one."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def positions_in_segment(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each element within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`. An empty segment sums to 0."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), values.dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def split_segments(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Split `values` into one view per segment."""
    return [values[start:stop] for start, stop in pairwise(offsets.tolist())]


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
