"""Load byte-level BPE merge rules, compute their lookahead and apply them to pre-tokenized pieces."""

import heapq
import json
from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa

from tillbook.llm.words import lengths_to_offsets, sum_segments

# Pieces up to this many bytes are merged in one vectorized batch, which takes at most this many
# iterations. Longer pieces use a heap.
SHORT_PIECE_BYTES = 48
# Bytes that map to their own code point in a tokenizer file. The rest map to U+0100 and up, in order.
_VISIBLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)
_TOMBSTONE = -1


@dataclass(frozen=True)
class MergeList:
    """A BPE model: each token's bytes, each byte's token id, special tokens and merge rules by rank.

    Rule r merges the tokens `divmod(pairs[r], len(spellings))` into `products[r]`.
    """

    spellings: pa.BinaryArray
    byte_tokens: np.ndarray
    special_tokens: dict[bytes, int]
    pairs: pd.Index
    products: np.ndarray
    lookahead: int

    @classmethod
    def from_json(cls, tokenizer_json: str) -> Self:
        """Read a plain byte-level BPE tokenizer in the JSON format of the tokenizers library."""
        tokenizer = json.loads(tokenizer_json)
        _validate_tokenizer(tokenizer)
        vocabulary = tokenizer["model"]["vocab"]
        substitutes = count(0x100)
        alphabet = [
            chr(byte if byte in _VISIBLE_BYTES else next(substitutes))
            for byte in range(256)
        ]
        to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        special_tokens = {
            added["content"].encode(): added["id"]
            for added in tokenizer["added_tokens"]
        }
        bytes_by_id = {
            i: token.translate(to_byte).encode("latin-1")
            for token, i in vocabulary.items()
        }
        bytes_by_id |= {i: content for content, i in special_tokens.items()}
        token_bytes = [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 1)]
        merges = (
            m.split(" ") if isinstance(m, str) else m
            for m in tokenizer["model"]["merges"]
        )
        rules = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        left, right, merged = np.array(rules, np.int64).reshape(-1, 3).T
        return cls(
            pa.array(token_bytes, pa.binary()),
            np.array([vocabulary[char] for char in alphabet]),
            special_tokens,
            pd.Index(left * len(token_bytes) + right),
            merged.copy(),
            sufficient_lookahead(rules, list(map(len, token_bytes))),
        )

    def apply(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the non-empty pieces of byte array `data`, returning token ids and per-piece offsets."""
        tokens = self.byte_tokens[data]
        lengths = np.diff(offsets)
        is_short = lengths <= SHORT_PIECE_BYTES
        positions = np.flatnonzero(np.repeat(is_short, lengths))
        self._merge_together(tokens, positions, lengths[is_short])
        for start, stop in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
            tokens[start:stop] = self._merge_by_heap(tokens[start:stop])
        live = tokens != _TOMBSTONE
        return tokens[live].astype(np.int32), lengths_to_offsets(
            sum_segments(live.astype(np.int32), offsets)
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the number of rules as a sentinel if no rule matches."""
        ranks = self.pairs.get_indexer(left * len(self.spellings) + right)
        ranks[ranks < 0] = len(self.products)
        return ranks

    def _merge_together(
        self, tokens: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge a batch in place. Each iteration applies every piece's lowest-rank, leftmost merge."""
        no_merge = len(self.products)
        ranks = np.append(
            self._ranks(tokens[positions[:-1]], tokens[positions[1:]]), no_merge
        )
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = no_merge
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best >> 32 < no_merge
            idx = best[has_merge] & 0xFFFFFFFF
            merged = self.products[ranks[idx]]
            tokens[positions[idx]], tokens[positions[idx + 1]] = merged, _TOMBSTONE
            # These lookups can cross a piece boundary; the next iteration resets those ranks.
            ranks[idx] = self._ranks(
                merged, tokens[positions.take(idx + 2, mode="clip")]
            )
            ranks[idx - 1] = self._ranks(tokens[positions[idx - 1]], merged)
            active = np.repeat(has_merge, lengths)
            active[idx + 1] = False
            active = np.flatnonzero(active)
            positions = positions[active]
            ranks = ranks[active]
            lengths = lengths[has_merge] - 1

    def _merge_by_heap(self, piece: np.ndarray) -> list[int]:
        """Apply the merge rules to one piece, lowest rank and leftmost first."""
        no_merge, size = len(self.products), len(piece)
        ranks = [*self._ranks(piece[:-1], piece[1:]).tolist(), no_merge]
        heap = [rank * size + idx for idx, rank in enumerate(ranks) if rank < no_merge]
        heapq.heapify(heap)
        tokens = piece.tolist()
        next_idx = list(range(1, size + 1))
        prev_idx = list(range(-1, size))
        while heap:
            rank, idx = divmod(heapq.heappop(heap), size)
            if ranks[idx] != rank:
                continue
            right = next_idx[idx]
            tokens[idx], tokens[right] = self.products.item(rank), _TOMBSTONE
            next_idx[idx], prev_idx[next_idx[right]] = next_idx[right], idx
            ranks[idx] = ranks[right] = no_merge
            for left in (prev_idx[idx], idx):
                if left >= 0 and next_idx[left] < size:
                    pair = tokens[left] * len(self.spellings) + tokens[next_idx[left]]
                    ranks[left] = (
                        self.pairs.get_loc(pair) if pair in self.pairs else no_merge
                    )
                    if ranks[left] < no_merge:
                        heapq.heappush(heap, ranks[left] * size + left)
        return tokens


def sufficient_lookahead(
    rules: list[tuple[int, int, int]], token_lengths: list[int]
) -> int:
    """Return how many bytes must follow a token to guarantee that further input cannot change it.

    Apply the rules (left, right, merged) in order, and define the frontier as the position up to
    which no continuation has changed the tokens. It starts at the end of the input. A rule moves it
    back by the length of its left token, but only if its right token can occur just after the
    frontier. `lookahead[t]` bounds how far back the frontier can be while token t is in that
    position. Berglund and van der Merwe (2023) show that a finite lookahead exists if, as enforced
    here, no rule uses a token produced by a later rule.
    """
    lookahead = [0] * len(token_lengths)
    used_tokens = set()
    for left, right, merged in rules:
        if merged in used_tokens:
            raise ValueError("a merge uses a token that a later merge makes")
        used_tokens.update((left, right))
        lookahead[left] = max(lookahead[left], lookahead[right] + token_lengths[left])
        lookahead[merged] = max(lookahead[merged], lookahead[left])
    return max(lookahead)


def _validate_tokenizer(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or tokenizer.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            added.get(flag)
            for added in tokenizer["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")
