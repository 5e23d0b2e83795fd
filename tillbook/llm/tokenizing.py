"""A streaming byte-level BPE encoder and decoder, and Spark jobs that apply them to a corpus.

The encoder accepts blocks of any size and emits each token as soon as no later byte can change it.
Between blocks it buffers little more than the merge list's lookahead, regardless of text or word
length. The decoder buffers at most the first three bytes of one character.
"""

import codecs
import re
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillbook.llm.merges import MergeList
from tillbook.llm.pieces import CONTEXT_BYTES, character_classes, find_piece_starts
from tillbook.llm.tasks import map_texts
from tillbook.llm.words import to_list_array, split_segments, flatten_string_bytes

BLOCK_BYTES = 1 << 20
BLOCK_TOKENS = 1 << 16


@dataclass(frozen=True)
class Tokenizer:
    """A BPE merge list and the character classes used to pre-tokenize text into pieces."""

    merges: MergeList
    classes: np.ndarray

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a tokenizer from JSON. It is serialized to tasks, so executors don't need the file."""
        return cls(
            MergeList.from_json(Path(path).read_text("utf-8")), character_classes()
        )

    def encode(
        self, texts: pa.StringArray, block_bytes: int = BLOCK_BYTES
    ) -> pa.ListArray:
        """Return the token ids of each text, streaming all texts through a single encoder."""
        data, offsets = flatten_string_bytes(texts)
        encoder = StreamEncoder(self)
        id_blocks = [np.empty(0, np.int32)]
        for start in range(0, len(data), block_bytes):
            block = data[start : start + block_bytes]
            text_ends = offsets[(offsets > start) & (offsets <= start + len(block))]
            id_blocks.append(encoder.feed(block, text_ends - start))
        ids = np.concatenate(id_blocks)
        return to_list_array(
            ids, np.searchsorted(encoder.token_ends(ids), offsets, side="right")
        )

    def decode(self, token_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text.

        A null list decodes to an empty string. Null and unknown ids are skipped.
        """
        ids = token_lists.values.fill_null(-1).to_numpy()
        decoder, texts = StreamDecoder(self), []
        for row_ids in split_segments(ids, token_lists.offsets.to_numpy()):
            blocks = (
                row_ids[i : i + BLOCK_TOKENS]
                for i in range(0, len(row_ids), BLOCK_TOKENS)
            )
            texts.append("".join([*map(decoder.feed, blocks), decoder.finish()]))
        return pa.array(texts, pa.string())


class StreamEncoder:
    """Encodes a stream of UTF-8 bytes as token ids, recognising special tokens in the text."""

    def __init__(self, tokenizer: Tokenizer):
        self._merges = tokenizer.merges
        self._classes = tokenizer.classes
        special_tokens = sorted(self._merges.special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, special_tokens)) or b"(?!)")
        self._undecided = CONTEXT_BYTES + max(map(len, special_tokens), default=0)
        self._lengths = pc.binary_length(self._merges.spellings).to_numpy()
        # `_data` is the byte buffer. Its first `_emitted` bytes are already encoded and are kept
        # only as context. `_breaks` marks the text boundaries in the buffer.
        self._data = np.empty(0, np.uint8)
        self._emitted = 0
        self._breaks = np.ones(1, bool)

    @property
    def held_bytes(self) -> int:
        """The number of bytes currently buffered."""
        return len(self._data)

    def token_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the byte offset at which each token ends."""
        return np.cumsum(self._lengths.take(ids), dtype=np.int64)

    def feed(self, block: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
        """Consume the next block of bytes and return the token ids that can no longer change.

        `text_ends` holds the offsets within `block` at which texts end.
        """
        data = np.concatenate([self._data, block])
        is_boundary = np.concatenate([self._breaks, np.zeros(len(block), bool)])
        is_boundary[len(self._data) + text_ends] = True
        # Piece boundaries before `safe_end` don't depend on later input.
        safe_end = (
            len(data)
            if is_boundary[-1]
            else max(len(data) - self._undecided, self._emitted)
        )
        special_spans = self._special_spans(data, is_boundary, safe_end)
        safe_end = max([safe_end, *(stop for _, stop in special_spans)])
        for start, stop in special_spans:
            is_boundary[[start, stop]] = True
        is_piece_start = find_piece_starts(data, is_boundary[:-1], self._classes)
        for start, stop in special_spans:
            is_piece_start[start + 1 : stop] = False

        ids = np.empty(0, np.int32)
        emitted = self._emitted
        if safe_end > emitted:
            is_piece_start[emitted] = True
            piece_starts = np.flatnonzero(is_piece_start[emitted:safe_end])
            ids = self._encode_pieces(data[emitted:safe_end], piece_starts)
            if is_boundary[safe_end]:
                emitted = safe_end
            else:
                token_ends = self.token_ends(ids)
                stable_bytes = max(
                    piece_starts[-1], safe_end - emitted - self._merges.lookahead
                )
                ids = ids[: np.searchsorted(token_ends, stable_bytes, side="right")]
                emitted += token_ends[len(ids) - 1] if len(ids) else 0
        buffer_start = max(emitted - CONTEXT_BYTES, 0)
        self._data, self._breaks = (
            data[buffer_start:].copy(),
            is_boundary[buffer_start:].copy(),
        )
        self._emitted = emitted - buffer_start
        return ids

    def _special_spans(
        self, data: np.ndarray, is_boundary: np.ndarray, safe_end: int
    ) -> list[tuple[int, int]]:
        """Find the spans of special tokens that start before `safe_end` and lie within one text."""
        spans, position = [], self._emitted
        while (
            match := self._special.search(data.data, position)
        ) and match.start() < safe_end:
            position = match.start() + 1
            if not is_boundary[position : match.end()].any():
                spans.append(match.span())
                position = match.end()
        return spans

    def _encode_pieces(self, data: np.ndarray, piece_starts: np.ndarray) -> np.ndarray:
        """Return the token ids of all pieces in order, applying BPE once per distinct piece."""
        offsets = np.append(piece_starts, len(data)).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.binary(), len(piece_starts), buffers
        ).dictionary_encode()
        tokens = to_list_array(
            *self._merges.apply(*flatten_string_bytes(pieces.dictionary))
        )
        codes = pieces.indices.to_numpy()
        for content, token_id in self._merges.special_tokens.items():
            if (code := pieces.dictionary.index(content).as_py()) >= 0:
                codes = np.where(codes == code, len(tokens), codes)
                tokens = pa.concat_arrays([tokens, pa.array([[token_id]], tokens.type)])
        return tokens.take(codes).values.to_numpy()


class StreamDecoder:
    """Decodes a stream of token ids to text, buffering only an incomplete UTF-8 sequence."""

    def __init__(self, tokenizer: Tokenizer):
        self._spellings = tokenizer.merges.spellings
        self._unfinished = b""

    def feed(self, ids: np.ndarray) -> str:
        """Return the characters completed by `ids`. Invalid UTF-8 is replaced with U+FFFD."""
        token_bytes = self._spellings.take(
            ids[(ids >= 0) & (ids < len(self._spellings))]
        )
        data = (
            self._unfinished
            + token_bytes.buffers()[2][: token_bytes.total_values_length]
        )
        text, consumed = codecs.utf_8_decode(data, "replace", False)
        self._unfinished = data[consumed:]
        return text

    def finish(self) -> str:
        """Flush and reset the decoder for reuse. An incomplete character becomes U+FFFD."""
        pending, self._unfinished = self._unfinished, b""
        return pending.decode(errors="replace")


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace `token_ids` with the tokens of the full text. A null text has no tokens.

    Rows are processed independently, so null or duplicate ids have no effect. Empty input produces
    empty output.
    """
    return map_texts(
        docs, lambda texts: [tokenizer.encode(texts)], "token_ids array<int>"
    )


def decode_tokens(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace `decoded` with the text decoded from `token_ids`; see `Tokenizer.decode`."""

    @arrow_udf("string")
    def decode(token_lists: pa.Array) -> pa.Array:
        return tokenizer.decode(token_lists)

    return df.withColumn("decoded", decode("token_ids"))


def encode_and_decode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply `encode_texts` and `decode_tokens` in a single pass, for round-trip validation."""

    def round_trip(texts: pa.StringArray) -> list[pa.Array]:
        token_ids = tokenizer.encode(texts)
        return [token_ids, tokenizer.decode(token_ids)]

    return map_texts(docs, round_trip, "token_ids array<int>, decoded string")
