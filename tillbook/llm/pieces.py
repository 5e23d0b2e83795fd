"""Byte-level BPE pre-tokenization: split text into the pieces within which merges are applied.

A piece is an English contraction, a run of whitespace, or a run of letters, of numbers or of other
characters with at most one leading space. The last character of a whitespace run joins the
following piece or forms its own. These rules need only a few characters of context on either side,
so they can be vectorized over all positions and applied to a stream.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Suffixes that form a single piece with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# The code points with Unicode's White_Space property.
WHITE_SPACE = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
# Maximum bytes of context needed on either side to decide whether a piece starts at a given byte.
CONTEXT_BYTES = 16

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
_BLANK, _APOSTROPHE = b" '"
_SURROGATES = range(0xD800, 0xE000)
# Unicode planes from this code point up contain no letters, numbers or whitespace.
_CLASSIFIED_POINTS = 0x40000


def character_classes() -> np.ndarray:
    """Build the code point to character class lookup. The last entry covers all higher code points."""
    code_points = range(_CLASSIFIED_POINTS)
    characters = pa.array(["" if cp in _SURROGATES else chr(cp) for cp in code_points])
    classes = np.full(len(code_points), _OTHER, np.uint8)
    classes[pc.utf8_is_alpha(characters).to_numpy(False)] = _LETTER
    classes[pc.utf8_is_numeric(characters).to_numpy(False)] = _NUMBER
    classes[WHITE_SPACE] = _WHITE
    return classes


def find_piece_starts(
    data: np.ndarray, text_starts: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return a byte mask of piece starts in UTF-8 `data`. `text_starts` marks each text's first byte."""
    byte_class, byte_offset = _byte_classes(data, classes)
    starts = text_starts.copy()
    starts[1:] |= (byte_class[1:] != byte_class[:-1]) & (data[:-1] != _BLANK)
    space_ends = np.flatnonzero(
        (byte_class[:-1] == _WHITE) & (byte_class[1:] != _WHITE) & ~text_starts[1:]
    )
    starts[space_ends - byte_offset[space_ends]] = True

    apostrophes = np.flatnonzero((data == _APOSTROPHE) & starts)
    for suffix in CONTRACTIONS:
        matches = apostrophes[apostrophes + len(suffix) < len(data)]
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (data[matches + offset] == letter) & ~text_starts[matches + offset]
            ]
        starts[matches + 1] = False
        match_ends = matches + len(suffix) + 1
        starts[match_ends[match_ends < len(data)]] = True
    return starts


def _byte_classes(
    data: np.ndarray, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's character class and its offset within that UTF-8 character."""
    padded = np.append(data, np.zeros(3, np.uint8))
    byte_class = np.frombuffer(
        bytearray(padded).translate(classes[:256].tobytes()), np.uint8
    )
    byte_offset = np.zeros_like(byte_class)
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = (
        2 + (data[lead_positions] >= 0xE0).astype(int) + (data[lead_positions] >= 0xF0)
    )
    for width in (2, 3, 4):
        starts = lead_positions[widths == width]
        code_points = (padded[starts] & (0x7F >> width)).astype(np.intp)
        for i in range(1, width):
            code_points = code_points << 6 | padded[starts + i] & 0x3F
        for i in range(width):
            byte_class[starts + i], byte_offset[starts + i] = (
                classes.take(code_points, mode="clip"),
                i,
            )
    return byte_class[: len(data)], byte_offset
