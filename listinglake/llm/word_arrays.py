"""Words of many texts at once, as numpy arrays.

Splitting and hashing words one Python object at a time dominates the cost
of text jobs. Here a slice of texts becomes one array of code points; word
boundaries come from comparing character classes of neighbours, and every
word's 64-bit hash comes from one running sum. Slices are bounded by
characters, so memory does not depend on how many rows a batch holds; one
text longer than the bound is a slice of its own.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

SLICE_CHARS = 1_000_000
# For hashing alone: its arrays take some fifty bytes a character.
HASH_CHARS = 250_000

SPACE, OTHER, LETTER, NUMBER = 0, 1, 2, 3
# Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def text_slices(texts: list[str], max_chars: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that hold at most ``max_chars`` characters, or one text."""
    return length_slices([len(text) for text in texts], max_chars)


def length_slices(lengths: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive lengths whose sum is at most ``most``, or one length."""
    start = size = 0
    for i, length in enumerate(lengths):
        if i > start and size + length > most:
            yield start, i
            start, size = i, 0
        size += length
    if start < len(lengths):
        yield start, len(lengths)


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of code points, and where each text starts (and the last ends)."""
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=offsets[1:])
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32), offsets


@lru_cache(maxsize=1)
def unicode_classes() -> np.ndarray:
    """The class (space, other, letter or number) of every code point."""
    first = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((first.get(unicodedata.category(chr(c))[0], OTHER)
                         for c in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)
    table[WHITE_SPACE] = SPACE
    return table


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of the splitmix generator)."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def character_values(fold_ascii_case: bool) -> np.ndarray:
    """A random 64-bit value per code point; with folding, A-Z share those of a-z."""
    table = mixed((np.arange(sys.maxunicode + 1, dtype=np.uint64) + np.uint64(1)) * _BASE)
    if fold_ascii_case:
        table[65:91] = table[97:123]
    return table


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    ups, downs = np.full(length, _BASE), np.full(length, _INVERSE)
    ups[0] = downs[0] = 1
    return np.cumprod(ups), np.cumprod(downs)


def hash_spans(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               fold_ascii_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each span of characters; equal strings have equal hashes."""
    ups, downs = _powers(1 << max(18, int(len(codes)).bit_length()))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(character_values(fold_ascii_case)[codes] * ups[: len(codes)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * downs[starts])


def word_spans(is_word: np.ndarray, codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Longest runs of word characters within each text.

    ``is_word`` says for each code point whether it belongs to words.
    Returns the starts and ends of the words, and for each text the index of
    its first word (with the total as a last entry).
    """
    inside = np.zeros(len(codes) + 2, bool)
    inside[1:-1] = is_word[codes]
    begins = inside[1:-1] & ~inside[:-2]
    finishes = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(codes))]
    begins[cuts] = inside[1:-1][cuts]
    finishes[cuts - 1] = inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


# Word ends that both byte-pair vocabularies split off after an apostrophe.
CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]


def _contractions(codes: np.ndarray, kinds: np.ndarray, offsets: np.ndarray,
                  free_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each apostrophe ending that begins a token of its own."""
    marks = np.flatnonzero(codes == ord("'"))
    if not len(marks):
        return marks, marks
    marks = marks[free_start[marks]]
    text_end = offsets[np.searchsorted(offsets, marks, "right")]
    ends = np.zeros(len(marks), np.int64)
    for tail in CONTRACTIONS:
        fits = marks + len(tail) < text_end
        for k, letter in enumerate(tail, 1):
            fits &= codes[np.minimum(marks + k, len(codes) - 1)] == ord(letter)
        ends = np.where((ends == 0) & fits, marks + 1 + len(tail), ends)
    return marks[ends > 0], ends[ends > 0]


def token_starts(codes: np.ndarray, offsets: np.ndarray, keep_spaces: bool) -> tuple[np.ndarray, np.ndarray]:
    """Where the pieces start that byte-pair merges never cross, and each character's class.

    Pieces are runs of letters, of numbers and of other characters, and
    apostrophe endings. With ``keep_spaces`` a single blank joins the piece
    after it and other white space forms pieces; without, white space only
    separates and every number character is a piece of its own.
    """
    n = len(codes)
    kinds = unicode_classes()[codes]
    first = np.zeros(n + 1, bool)
    first[offsets] = True
    first = first[:n]
    before = np.empty_like(kinds)
    before[:1], before[1:] = SPACE, kinds[:-1]
    starts = first | (kinds != before)
    if keep_spaces:
        blank_before = np.zeros(n, bool)
        blank_before[1:] = codes[:-1] == 32
        blank_before &= ~first
        # The last white space before a word is cut off; a blank then joins the word.
        last = np.zeros(n, bool)
        last[:-1] = (kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~first[1:]
        starts |= last
        starts &= ~(blank_before & (kinds != SPACE))
        free = first | ((before != OTHER) & ~blank_before)
    else:
        starts |= kinds == NUMBER
        free = first | (before != OTHER)
    marks, ends = _contractions(codes, kinds, offsets, free)
    starts[marks] = True
    starts[marks + 1] = False
    inner = ends < n
    after = ends[inner]
    if keep_spaces:
        starts[after] |= kinds[after] != SPACE
    else:
        starts[after] = True
    return starts, kinds
