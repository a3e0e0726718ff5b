"""Word shingles of texts and their MinHash signatures, as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from listinglake.llm.word_arrays import HASH_CHARS, code_points, hash_spans, mixed, text_slices, word_spans

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 32, 4
HASHES = BANDS * BAND_ROWS


@lru_cache(maxsize=1)
def _between_ascii_blanks() -> np.ndarray:
    """Everything but the blank and the control characters from tab to carriage return."""
    table = np.ones(0x110000, bool)
    table[[0x20, *range(0x09, 0x0E)]] = False
    return table


def shingle_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles.

    A shingle is five words in a row, with A-Z in lower case; a text of
    fewer words has its whole word sequence as one, and one without words none.
    """
    for first, last in text_slices(texts, HASH_CHARS):
        codes, offsets = code_points(texts[first:last])
        if not len(codes):
            yield from [np.zeros(0, np.uint64)] * (last - first)
            continue
        starts, ends, firsts = word_spans(_between_ascii_blanks(), codes, offsets)
        words = hash_spans(codes, starts, ends, fold_ascii_case=True)
        n = max(len(words) - SHINGLE_WORDS + 1, 0)
        shingles = np.zeros(n, np.uint64)
        for k in range(SHINGLE_WORDS):
            shingles = mixed(shingles + words[k:k + n])
        for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(shingles[a:b - SHINGLE_WORDS + 1])
            elif b > a:
                whole = np.full(1, b - a, np.uint64)
                for word in words[a:b]:
                    whole = mixed(whole + word)
                yield whole
            else:
                yield np.zeros(0, np.uint64)


@lru_cache(maxsize=1)
def _hash_family() -> tuple[np.ndarray, np.ndarray]:
    draws = np.random.default_rng(20240229).integers(1, 1 << 63, (2, HASHES, 1), np.uint64)
    return draws[0] | np.uint64(1), draws[1]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of shingles, as 32-bit integers."""
    factors, shifts = _hash_family()
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for first in range(0, len(shingles), 4096):
        part = shingles[first:first + 4096]
        np.minimum(least, ((part * factors + shifts) >> np.uint64(32)).astype(np.uint32).min(axis=1), out=least)
    return least


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One key per band of each signature; equal bands have equal keys."""
    rows = signatures.reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2])
    for k in range(BAND_ROWS):
        keys = mixed(keys + rows[:, :, k])
    return keys.view(np.int64)
