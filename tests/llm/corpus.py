"""Helpers for building small test corpora. All text is synthetic."""

import re
from functools import reduce
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import xxhash

SYLLABLES = "ba de ki lo mu na pe ri so tu va ze".split()
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "score text_hash line position row node kept count words shard origin a.b".split()
)
SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}


def random_text(rng, n_words, syllables=SYLLABLES):
    """Generate a line of `n_words` synthetic words."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def add_insults(rng, text):
    """Insert three variants of a synthetic insult at random positions in the text."""
    words = text.split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), f"grumbl{random_text(rng, 1)}")
    return " ".join(words)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def edge_case_rows(long_text_words=30_000):
    """Return (doc_id, text, source) rows covering nulls, blanks, duplicates and very long texts."""
    rng = Random(0)
    duplicate_row = (9004, random_text(rng, 30), "a")
    return [
        (9000, None, None),
        (9001, "", "a"),
        (9002, " \t\n\r\n\v\f", "b"),
        (9003, "Ünï cödé 漢字 😀 \x00 İ\r\nONE one\n", None),
        duplicate_row,
        duplicate_row,
        (9004, random_text(rng, 20), "b"),
        (None, random_text(rng, 15), "a"),
        (None, random_text(rng, 12), None),
        (9005, random_text(rng, long_text_words), "c"),
        (9006, "x" * 20_000, "c"),
    ]


def make_arrow_table(name, rows):
    """Build an Arrow table from tuples using `SCHEMAS[name]`, plus the `CONFLICTING_COLUMNS`."""
    columns = {
        column: pa.array([row[i] if i < len(row) else None for row in rows], dtype)
        for i, (column, dtype) in enumerate(SCHEMAS[name].items())
    }
    extra_values = pa.array(["extra"] * len(rows), pa.string())
    return pa.table(columns | dict.fromkeys(CONFLICTING_COLUMNS, extra_values))


def write_corpus(folder, **tables):
    """Write each table as up to three Parquet files and return the path. Omitted tables are empty."""
    for name in SCHEMAS:
        table = make_arrow_table(name, tables.get(name, []))
        (folder / f"{name}.parquet").mkdir()
        rows_per_file = len(table) // 3 + 1
        for start in range(0, max(len(table), 1), rows_per_file):
            pq.write_table(
                table.slice(start, rows_per_file),
                folder / f"{name}.parquet/{start:06}.parquet",
            )
    return str(folder)


def splitmix64(value):
    """Apply the SplitMix64 finalizer."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        value = (value ^ value >> shift) * multiplier % 2**64
    return value ^ value >> 31


def word_hash(word):
    return xxhash.xxh3_64_intdigest(word.encode())


def combine_hashes(hashes):
    return splitmix64(
        reduce(lambda acc, h: (acc * 0x9E3779B97F4A7C15 + h) % 2**64, hashes)
    )


def ngram_hashes(word, ngram_sizes):
    """Hash each character n-gram of the word, padded with a space on both sides."""
    char_hashes = [splitmix64(ord(char)) for char in f" {word} "]
    return [
        combine_hashes(char_hashes[i : i + n])
        for n in ngram_sizes
        for i in range(len(char_hashes) - n + 1)
    ]


def lookup_embedding(embeddings, feature_hash):
    return embeddings[((feature_hash >> 32) * (len(embeddings) - 1) >> 32) + 1].astype(
        float
    )
