"""Convert texts to templates by replacing numbers, names and units with typed placeholders."""

import re
from collections.abc import Callable, Sequence
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.tasks import Columns
from tillbook.llm.words import (
    PUNCTUATION,
    TokenizedTexts,
    to_list_array,
    mix_hashes,
    lengths_to_offsets,
    positions_in_segment,
    hash_windows,
)

# English numbers that are written as one word.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, money and proportion. Each may also take a plural s.
UNITS = """
    mm cm m km ft yd mi millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches foot feet yard mile mph km/h m/s
    mg g kg oz lb milligram gram kilogram kilo ounce pound ton tonne
    ml l milliliter millilitre liter litre cup pint quart gallon
    sec min hr second minute hour day week month year
    $ € £ ¥ usd eur gbp cent dollar euro yen rupee peso
    % percent degree °c °f
""".split()

# Common sentence-initial words, which are not treated as names when capitalised.
SENTENCE_OPENERS = """
    the an this that these those there he she it we you they his her its their each every all some
    if when while after before since then and but or so in on at for from with by of to as
    what which who whom whose where why how is are was were do does did can will
    find calculate compute solve let given suppose
""".split()

# Scripts written without spaces between words. Each character is treated as one word.
UNSPACED_SCRIPTS = "Han Hiragana Katakana Thai Lao Khmer Myanmar Tibetan".split()
# Full-width punctuation used by these scripts, treated as whitespace.
WIDE_PUNCTUATION = "\u3000、。，．！？：；（）「」『』《》〈〉【】"

WINDOW_SCHEMA = (
    "window long, position long, text_words long, is_bare boolean,"
    " kinds array<tinyint>, values array<long>"
)

_UNIT = f"(?:{'|'.join(map(re.escape, UNITS))})s?"
_NUMBER = rf"^(\+?\d[\d.,:/]*(st|nd|rd|th)?|{'|'.join(NUMBER_WORDS)})$"
_UNSPACED = "".join(rf"\p{{{script}}}" for script in UNSPACED_SCRIPTS)
# Regex replacements that insert word boundaries in unspaced scripts and between numbers and units.
_SPLIT_PATTERNS = {
    f"[{WIDE_PUNCTUATION}]": " ",
    f"([{_UNSPACED}])": r" \1 ",
    r"(\p{Sc})(\d)": r"\1 \2",
    rf"(?i)(\d)-?({_UNIT}(?:\PL|$))": r"\1 \2",
}


class WordKind(IntEnum):
    """The role of a word in a template: a literal or a type of placeholder."""

    LITERAL = 0
    NUMBER = 1
    UNIT = 2
    NAME = 3


def normalize_words(texts: pa.StringArray) -> tuple[TokenizedTexts, np.ndarray]:
    """Tokenize and normalize texts, returning the words and the `WordKind` of each.

    Words are lowercased and stripped of surrounding punctuation and any possessive s. A number and
    its unit become two words, whether or not a space separates them.
    """
    words = TokenizedTexts.split(texts)
    split_mask = pc.match_substring_regex(
        words.spellings, rf"[\d{_UNSPACED}{WIDE_PUNCTUATION}]"
    )
    candidates = words.spellings.filter(split_mask)
    for pattern, replacement in _SPLIT_PATTERNS.items():
        candidates = pc.replace_substring_regex(candidates, pattern, replacement)
    words = words.resplit(pc.replace_with_mask(words.spellings, split_mask, candidates))
    stripped = pc.replace_substring_regex(
        pc.utf8_trim(words.spellings, PUNCTUATION), "['’][sS]$", ""
    )
    lowercased = pc.utf8_lower(stripped)
    is_capitalised = pc.match_substring_regex(stripped, r"^\p{Lu}\p{Ll}")
    masks = {
        WordKind.NUMBER: pc.match_substring_regex(lowercased, _NUMBER),
        WordKind.UNIT: pc.match_substring_regex(lowercased, f"^{_UNIT}$"),
        WordKind.NAME: pc.and_not(
            is_capitalised, pc.is_in(lowercased, pa.array(SENTENCE_OPENERS))
        ),
    }
    kinds = np.select(
        [mask.to_numpy(False) for mask in masks.values()], list(masks), WordKind.LITERAL
    )
    words = words.respelled(lowercased)
    return words, kinds.astype(np.int8)[words.codes]


def extract_windows(
    texts: pa.StringArray,
    widths: Sequence[int],
    min_partial_line_width: int = 0,
    selector: Callable[[np.ndarray], np.ndarray] = lambda hashes: np.arange(
        len(hashes)
    ),
) -> tuple[np.ndarray, Columns]:
    """Return the text index and the `WINDOW_SCHEMA` columns of each window chosen by `selector`.

    For each of the `widths`, every word n-gram yields a literal window and, if it contains
    placeholders, a template window. `is_bare` marks template windows with only placeholders.
    Windows narrower than `min_partial_line_width` must span a whole line. `kinds` and `values` hold
    the `WordKind` and hash of each word in the window.
    """
    lines = pc.split_pattern(texts, "\n")
    words, kinds = normalize_words(lines.flatten())
    text_offsets = words.offsets[lines.offsets.to_numpy()]
    word_hashes = words.hashes()
    is_placeholder = kinds != WordKind.LITERAL
    template_hashes = np.where(
        is_placeholder,
        mix_hashes(np.arange(len(WordKind), dtype=np.uint64))[kinds],
        word_hashes,
    )
    placeholder_cumsum = lengths_to_offsets(is_placeholder)
    window_batches = []
    for width in widths:
        for input_hashes in (word_hashes, template_hashes):
            hashes = hash_windows(input_hashes, width)
            starts = selector(hashes)
            text_ends = text_offsets[
                np.searchsorted(text_offsets, starts, side="right")
            ]
            starts = starts[starts + width <= text_ends]
            if width < min_partial_line_width:
                starts = np.intersect1d(
                    starts, words.offsets[:-1][words.lengths == width]
                )
            if input_hashes is template_hashes:
                starts = starts[
                    placeholder_cumsum[starts + width] > placeholder_cumsum[starts]
                ]
            is_bare = (
                placeholder_cumsum[starts + width] - placeholder_cumsum[starts] == width
            )
            is_bare &= input_hashes is template_hashes
            window_batches.append(
                (hashes[starts], starts, np.full(len(starts), width), is_bare)
            )
    hashes, starts, lengths, is_bare = map(np.concatenate, zip(*window_batches))
    text_indices = np.searchsorted(text_offsets, starts, side="right") - 1
    offsets = lengths_to_offsets(lengths)
    word_indices = np.repeat(starts, lengths) + positions_in_segment(offsets)
    return text_indices, (
        hashes.view(np.int64),
        starts - text_offsets[text_indices],
        np.diff(text_offsets)[text_indices],
        is_bare,
        to_list_array(kinds[word_indices], offsets),
        to_list_array(word_hashes[word_indices].view(np.int64), offsets),
    )
