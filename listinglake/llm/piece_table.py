"""Token ids of texts, looked up piece by piece.

Byte-pair merges never cross the pieces that a vocabulary's split pattern
makes, and most pieces of a corpus occur again and again. A worker therefore
encodes each distinct piece once and assembles every text from the results.
The table only saves work: it is emptied when full, and a piece that is gone
is encoded anew.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np

from listinglake.llm.word_arrays import SPACE, code_points, hash_spans, text_slices, token_starts

# Characters whose new pieces are encoded together.
GROUP_CHARS = 2_000_000

# Encodes a list of pieces: all their ids in order, and the number of ids of each.
EncodePieces = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


class PieceTable:
    """Ids of the pieces seen so far, held in flat arrays and found by hash."""

    def __init__(self, encode: EncodePieces, keep_spaces: bool, special: dict[str, int],
                 normalize: Callable[[str], str] = str, max_pieces: int = 200_000):
        """``special`` strings are single tokens wherever they stand; other text is normalized."""
        self.encode, self.keep_spaces, self.max_pieces = encode, keep_spaces, max_pieces
        self.special, self.normalize = special, normalize
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")" if special else "(?!)()")
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.rows = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.int32)
        self.firsts = np.zeros(1, np.int64)

    def _pieces(self, codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the pieces that are encoded on their own."""
        starts, kinds = token_starts(codes, offsets, self.keep_spaces)
        begins = np.flatnonzero(starts)
        ends = np.append(begins[1:], len(codes))
        if not self.keep_spaces:
            words = kinds[begins] != SPACE
            begins, ends = begins[words], ends[words]
        return begins, ends

    def _add(self, hashes: np.ndarray, pieces: list[str]) -> None:
        ids, lengths = self.encode(pieces)
        rows = np.arange(len(pieces), dtype=np.int32) + np.int32(len(self.firsts) - 1)
        self.ids = np.concatenate([self.ids, ids])
        self.firsts = np.concatenate([self.firsts, self.firsts[-1] + np.cumsum(lengths)])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.rows = np.insert(self.rows, at, rows)

    def _missing(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.ones(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return self.hashes[at] != hashes

    def encode_texts(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each slice of the texts, all ids in order and the number of ids of each text."""
        if not any(map(self.special_pattern.search, texts)):
            for first, last in text_slices(texts, GROUP_CHARS):
                yield from self._encode_plain([self.normalize(t) for t in texts[first:last]])
            return
        parts = [self.special_pattern.split(t) for t in texts]
        plain = [self.normalize(p) for split in parts for p in split[::2]]
        ids, counts = map(np.concatenate, zip(*self._encode_plain(plain)))
        pieces = iter(np.split(ids, np.cumsum(counts)[:-1]))
        whole = [np.concatenate([next(pieces) if k % 2 == 0 else np.array([self.special[p]], np.int32)
                                 for k, p in enumerate(split)]) for split in parts]
        yield np.concatenate(whole), np.array([len(w) for w in whole], np.int64)

    def _encode_plain(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if len(self.hashes) > self.max_pieces:
            self.clear()
        slices, new = [], {}
        for first, last in text_slices(texts):
            codes, offsets = code_points(texts[first:last])
            if not len(codes):
                slices.append((np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(last - first + 1, np.int64)))
                continue
            begins, ends = self._pieces(codes, offsets)
            distinct, where, index = np.unique(hash_spans(codes, begins, ends),
                                               return_index=True, return_inverse=True)
            slices.append((distinct, index.astype(np.int32), np.searchsorted(begins, offsets)))
            joined = None
            for k in np.flatnonzero(self._missing(distinct)).tolist():
                key = distinct[k]
                if key not in new:
                    joined = joined or "".join(texts[first:last])
                    new[key] = joined[begins[where[k]]:ends[where[k]]]
        if new:
            hashes = np.fromiter(new, np.uint64, len(new))
            order = np.argsort(hashes)
            pieces = list(new.values())
            self._add(hashes[order], [pieces[k] for k in order.tolist()])
        for distinct, index, text_firsts in slices:
            yield self._assemble(distinct, index, text_firsts)

    def _assemble(self, distinct, index, text_firsts) -> tuple[np.ndarray, np.ndarray]:
        if not len(index):
            return np.zeros(0, np.int32), np.zeros(len(text_firsts) - 1, np.int64)
        rows = self.rows[np.searchsorted(self.hashes, distinct)][index]
        lengths = self.firsts[rows + 1] - self.firsts[rows]
        totals = np.concatenate([[0], np.cumsum(lengths)])
        sources = np.repeat(self.firsts[rows] - totals[:-1], lengths) + np.arange(totals[-1])
        return self.ids[sources], np.diff(totals[text_firsts])
