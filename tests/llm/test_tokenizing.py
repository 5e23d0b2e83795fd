"""Test that the streaming tokenizer matches the tokenizers library for any block boundaries."""

import json
import os
import re
from hashlib import sha256
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import edge_case_rows
from tests.tables import to_multiset, rows
from tillbook.llm import queries
from tillbook.llm.merges import MergeList, sufficient_lookahead
from tillbook.llm.tokenizing import (
    StreamDecoder,
    StreamEncoder,
    decode_tokens,
    encode_texts,
)

# Synthetic fragments that produce token-boundary edge cases when concatenated.
FRAGMENTS = [
    *"a'stmd1é漢😀!\n\t \x1c\x85 　½",
    *["  ", "re", "ll", "ve", "'l", " the", "<|endoftext|>", "<|endof", "text|>"],
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
    "".join
)


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_default_tokenizer()


@pytest.fixture(scope="module")
def library():
    path = Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    return tokenizers.Tokenizer.from_file(str(path))


def expected_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


@settings(database=None, deadline=None, max_examples=60)
@given(st.lists(TEXTS, max_size=5), st.sampled_from([1, 7, 50, 10_000]))
def test_tokens_are_independent_of_block_size(tokenizer, library, texts, block_bytes):
    encoded = tokenizer.encode(pa.array(texts, pa.string()), block_bytes)
    assert encoded.to_pylist() == [expected_ids(library, text) for text in texts]
    assert tokenizer.decode(encoded).to_pylist() == texts


@pytest.mark.parametrize("letters", ["a", "thein", " ", "=-", "0123456789", "漢字のす"])
def test_encodes_long_word_in_constant_memory(tokenizer, library, letters):
    text = "".join(Random(1).choices(letters, k=6001))
    encoder, ids = StreamEncoder(tokenizer), []
    for block in np.array_split(np.frombuffer(text.encode(), np.uint8), 30):
        ids.extend(encoder.feed(block, np.empty(0, int)))
        assert encoder.held_bytes < tokenizer.merges.lookahead + 200
    ids.extend(encoder.feed(np.empty(0, np.uint8), np.array([0])))
    assert ids == expected_ids(library, text)


def test_appended_text_does_not_change_tokens_beyond_lookahead():
    merges = [("c", "d"), ("b", "c"), ("a", "b"), ("ab", "cd"), ("d", "a")]
    vocab = [*"abcd", *map("".join, merges)]
    rules = [tuple(map(vocab.index, (a, b, a + b))) for a, b in merges]
    lookahead = sufficient_lookahead(rules, list(map(len, vocab)))

    def get_boundaries(text, max_offset):
        spaced = " ".join(text)
        for a, b in merges:
            spaced = re.sub(rf"\b{a} {b}\b", a + b, spaced)
        return [
            end
            for end in np.cumsum(list(map(len, spaced.split())))
            if end <= max_offset
        ]

    def is_sufficient(margin):
        texts = map("".join, product("abcd", repeat=6))
        return all(
            get_boundaries(text[:5], 5 - margin) == get_boundaries(text, 5 - margin)
            for text in texts
        )

    assert (
        lookahead == 4 and is_sufficient(lookahead) and not is_sufficient(lookahead - 1)
    )


def test_decoder_matches_library_on_invalid_utf8(tokenizer, library):
    rng, decoder = Random(2), StreamDecoder(tokenizer)
    for _ in range(200):
        ids = [
            rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(8)
        ]
        text = (
            "".join(decoder.feed(np.array([token])) for token in ids) + decoder.finish()
        )
        assert text == library.decode(ids, skip_special_tokens=False)


def test_rejects_unsupported_tokenizer(library):
    definition = json.loads(library.to_str()) | {"normalizer": {"type": "Lowercase"}}
    with pytest.raises(ValueError, match="plain byte-level BPE"):
        MergeList.from_json(json.dumps(definition))


def test_token_digests_cover_full_text_of_every_row(spark, make_corpus, library):
    def expected_row(doc_id, text, _):
        ids = expected_ids(library, text)
        joined_ids = ",".join(map(str, ids))
        decoded = library.decode(ids, skip_special_tokens=False)
        return (
            doc_id,
            len(ids),
            *(sha256(part.encode()).hexdigest() for part in (joined_ids, decoded)),
        )

    docs = edge_case_rows(300_000)
    actual = queries.token_digests(spark, make_corpus(documents=docs)).collect()
    assert to_multiset(actual) == to_multiset(expected_row(*row) for row in docs)


def test_decodes_stored_tokens_without_source_text(spark, make_table, tokenizer):
    encoded_df = encode_texts(make_table([(1, "naïve 😀"), (2, None)]), tokenizer)
    invalid_df = spark.sql("VALUES (3, NULL), (4, array(NULL, 64, -5, 99999))")
    decoded_df = decode_tokens(
        encoded_df.select("doc_id", "token_ids").union(invalid_df), tokenizer
    )
    assert rows(decoded_df, "doc_id", "decoded") == [
        (1, "naïve 😀"),
        (2, ""),
        (3, ""),
        (4, "a"),
    ]


def test_overwrites_existing_output_columns(make_table, tokenizer, library):
    docs_df = make_table([(1, "ba de")])
    conflicting_df = docs_df.withColumns(
        {"token_ids": docs_df.line, "decoded": docs_df.line}
    )
    encoded_df = encode_texts(conflicting_df, tokenizer)
    actual = rows(decode_tokens(encoded_df, tokenizer), "token_ids", "decoded")
    assert actual == [(library.encode("ba de", add_special_tokens=False).ids, "ba de")]
