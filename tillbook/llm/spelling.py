"""Group rare spelling variants of a word under its canonical form.

Each word's multiset of letters is encoded as a binary vector, with one dimension for the first "a",
one for the second "a", and so on. An insertion or deletion flips one dimension and a substitution
flips two, so PartEnum finds the vectors of all words at edit distance 1. Anagrams share a vector,
so their signatures are computed only once.

The difference between two close vectors identifies the removed and added letters. Candidates are
verified by applying that edit at each occurrence of the removed letter and looking up the result in
the vocabulary. This avoids a cross join between the anagrams of the two vectors.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    overlay,
    regexp_extract_all,
    size,
    struct,
    translate,
    when,
    xxhash64,
)

from tillbook.llm.part_enum import PartEnum, find_close_pairs
from tillbook.llm.tasks import Columns, map_texts, flat_map_texts
from tillbook.llm.words import (
    flatten_code_points,
    to_list_array,
    mix_hashes,
    lengths_to_offsets,
    positions_in_segment,
    sum_segments,
)
from tillbook.operators.graphs import find_roots
from tillbook.operators.keyed import lookup_join
from tillbook.sources.scratch import materialize

# ASCII letters and the upper quarter of Latin-1, for use inside a regex character class.
LATIN_LETTERS = r"A-Za-z\u00C0-\u00FF"

# The smallest prime above all code points. A dimension is this value times the occurrence index,
# plus the code point, so repeats of a letter are spread across different PartEnum partitions.
_ALPHABET_SIZE = 1_114_117
_NO_LETTER = -1
# Base of the polynomial hash used for fingerprints. It is odd, so it is invertible modulo 2**64.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_HASH_BASE_INVERSE = np.uint64(pow(int(_HASH_BASE), -1, 1 << 64))


@dataclass(frozen=True)
class VariantSettings:
    """A word is eligible if it has at least `min_letters` letters and `min_count` occurrences.

    Its canonical form is its most frequent neighbour at edit distance 1, provided that neighbour
    occurs at least `dominance` times as often.
    """

    min_letters: int = 5
    min_count: int = 3
    dominance: float = 2
    scheme: PartEnum = PartEnum()

    def __post_init__(self) -> None:
        if self.dominance <= 1:
            raise ValueError(
                "dominance must be above 1, or two words could be each other's form"
            )


def extract_word_occurrences(
    docs: DataFrame, min_letters: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return one (doc_id, word) row per maximal run of at least `min_letters` `letters`.

    Only A-Z are lowercased. Null or empty texts produce no rows. Duplicate rows and rows with a
    null id are included.
    """
    tokens = regexp_extract_all("text", lit(f"[{letters}]{{{min_letters},}}+"), 0)
    token = col("run")
    lowercased = when(octet_length(token) == length(token), lower(token)).otherwise(
        translate(token, string.ascii_uppercase, string.ascii_lowercase)
    )
    tokens_df = docs.select("doc_id", "text").select(
        "doc_id", explode(tokens).alias("run")
    )
    return tokens_df.select("doc_id", lowercased.alias("word"))


def group_spelling_variants(
    occurrences: DataFrame, settings: VariantSettings = VariantSettings()
) -> DataFrame:
    """Return one row per eligible word, with columns word, form, root, n, n_near and form_n.

    `occurrences` has one row per occurrence of a `word`. Two words are neighbours if they differ by
    one inserted, deleted or substituted code point. When choosing the canonical `form`, frequency
    ties are broken by code-point order. Following `form` links transitively gives the `root`, which
    identifies the group.

    Null words and extra columns are ignored, and word length is unbounded. Empty input produces
    empty output.
    """
    counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    is_eligible = (col("n") >= settings.min_count) & (
        length("word") >= settings.min_letters
    )
    words = index_words(counts.filter(is_eligible))

    directed_pairs = (
        struct(col(a).alias("own"), col(b).alias("near")) for a, b in ("ab", "ba")
    )
    top_neighbour = F.min(struct(-col("near.n"), "near.word", "near.n"))
    neighbours = (
        find_similar_word_pairs(words, settings.scheme)
        .select(inline(array(*directed_pairs)))
        .groupBy("own.word")
        .agg(count("*").alias("n_near"), top_neighbour.alias("best"))
    )
    form = when(col("best.n") >= settings.dominance * col("n"), col("best"))
    forms_df = materialize(
        words.join(neighbours, "word", "left").select(
            "word",
            form["word"].alias("form"),
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            form["n"].alias("form_n"),
        )
    )
    roots = find_roots(forms_df.selectExpr("word AS node", "form AS parent").dropna())
    return forms_df.join(
        roots.withColumnRenamed("node", "word"), "word", "left"
    ).select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def index_words(counts: DataFrame) -> DataFrame:
    """Materialize distinct (word, n) rows with a word_id, fingerprint and letter vector added."""
    features_df = map_texts(
        counts,
        _compute_word_features,
        "ones array<long>, fingerprint long",
        column="word",
    )
    id_columns = {"word_id": monotonically_increasing_id(), "vector": xxhash64("ones")}
    return materialize(features_df.withColumns(id_columns))


def find_similar_word_pairs(
    words: DataFrame, scheme: PartEnum = PartEnum()
) -> DataFrame:
    """Return each pair of words at edit distance 1 once, as (word, n) structs `a` and `b`.

    `words` must be the output of `index_words`.
    """
    edits_df = lookup_join(
        words.select("word_id", "word", "vector"),
        _candidate_edits(words, scheme),
        ["vector"],
    )
    probes = flat_map_texts(
        edits_df.filter(isnotnull("edits")).drop("vector"),
        _compute_edit_fingerprints,
        "word_id long, position long, fingerprint long",
        column="word",
    )
    word_struct = struct("word", "n")
    matches = lookup_join(
        probes,
        words.select("fingerprint", word_struct.alias("b")),
        ["fingerprint"],
        "inner",
    )
    pairs = lookup_join(
        matches, words.select("word_id", word_struct.alias("a")), ["word_id"], "inner"
    )

    def remove_edited_letter(word_col: str) -> Column:
        return overlay(word_col, lit(""), (col("position") + 1).cast("int"), 1)

    is_substitution = length("a.word") == length("b.word")
    expected = when(is_substitution, remove_edited_letter("b.word")).otherwise(
        col("b.word")
    )
    return (
        pairs.filter("a.word != b.word")
        .filter(remove_edited_letter("a.word") == expected)
        .select("a", "b")
    )


def _candidate_edits(words: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return the `edits` from each `vector` to a close vector, at most one per letter pair.

    The source of an edit is the vector with more letters or, on a tie, the one with fewer words.
    """
    vectors = materialize(
        words.groupBy("vector", "ones").agg(count("*").alias("words"))
    )
    pairs = find_close_pairs(vectors, scheme).filter(
        "size(only_a) < 2 AND size(only_b) < 2"
    )
    for side in "ab":
        word_counts = vectors.select(
            col("vector").alias(side), col("words").alias(f"words_{side}")
        )
        pairs = lookup_join(pairs, word_counts, [side], "inner")

    def build_edit(source: str, target: str) -> Column:
        removed, added = (
            get(f"only_{side}", 0) % _ALPHABET_SIZE for side in (source, target)
        )
        letters = struct(
            removed.alias("removed"), coalesce(added, lit(_NO_LETTER)).alias("added")
        )
        return struct(col(source).alias("vector"), letters.alias("letters"))

    length_diff = size("only_a") - size("only_b")
    a_is_source = when(length_diff == 0, col("words_a") <= col("words_b")).otherwise(
        length_diff > 0
    )
    edits_df = pairs.select(
        when(a_is_source, build_edit("a", "b"))
        .otherwise(build_edit("b", "a"))
        .alias("edit")
    )
    return edits_df.groupBy("edit.vector").agg(
        collect_list("edit.letters").alias("edits")
    )


class _FlattenedLetters:
    """Flat arrays of a batch's letters, with each one's `word` index, `position` and hash `term`."""

    def __init__(self, words: pa.StringArray):
        code_points, self.offsets = flatten_code_points(words)
        self.code = code_points.astype(np.int64)
        self.word = np.repeat(np.arange(len(words)), np.diff(self.offsets))
        self.position = positions_in_segment(self.offsets)
        self.power = np.cumprod(np.full(self.position.max(initial=0) + 1, _HASH_BASE))[
            self.position
        ]
        self.term = mix_hashes(code_points.astype(np.uint64) + 1) * self.power
        self.keys = self.word * _ALPHABET_SIZE + self.code


def _compute_word_features(words: pa.StringArray) -> Columns:
    letters = _FlattenedLetters(words)
    keys = np.sort(letters.keys)
    occurrence_indices = np.arange(len(keys)) - np.searchsorted(keys, keys)
    nonzero_dims = to_list_array(
        occurrence_indices * _ALPHABET_SIZE + keys % _ALPHABET_SIZE, letters.offsets
    )
    return nonzero_dims, sum_segments(letters.term, letters.offsets).view(np.int64)


def _compute_edit_fingerprints(rows: pa.RecordBatch, words: pa.StringArray) -> Columns:
    """Compute each word's fingerprint after each edit, at every position of the removed letter.

    Edited words are never constructed, so the cost per probe is independent of word length.
    """
    letters = _FlattenedLetters(words)
    edits = rows["edits"]
    removed, added = (field.to_numpy() for field in edits.flatten().flatten())
    search_keys = edits.value_parent_indices().to_numpy() * _ALPHABET_SIZE + removed
    order = np.argsort(letters.keys)
    starts, stops = (
        np.searchsorted(letters.keys[order], search_keys, side)
        for side in ("left", "right")
    )
    edit_idx = order[
        np.repeat(starts, stops - starts)
        + positions_in_segment(lengths_to_offsets(stops - starts))
    ]
    added = np.repeat(added, stops - starts)
    # Deleting any letter in a run of identical letters gives the same word, so only delete the first.
    same_as_prev = (letters.position[edit_idx] > 0) & (
        letters.code[edit_idx] == letters.code[edit_idx - 1]
    )
    edit_idx, added = (
        values[(added != _NO_LETTER) | ~same_as_prev] for values in (edit_idx, added)
    )

    word_idx = letters.word[edit_idx]
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters.term)])
    prefix_hash = prefix_sums[edit_idx] - prefix_sums[letters.offsets[word_idx]]
    suffix_hash = prefix_sums[letters.offsets[word_idx + 1]] - prefix_sums[edit_idx + 1]
    substituted_hash = (
        mix_hashes((added + 1).astype(np.uint64)) * letters.power[edit_idx]
        + suffix_hash
    )
    fingerprints = prefix_hash + np.where(
        added == _NO_LETTER, suffix_hash * _HASH_BASE_INVERSE, substituted_hash
    )
    return (
        rows["word_id"].take(word_idx),
        letters.position[edit_idx],
        fingerprints.view(np.int64),
    )
