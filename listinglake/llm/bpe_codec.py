"""Byte-pair encoding and decoding of text columns.

Every worker keeps an occurrence index over the distinct words of its batch:
each active merge has the list of all positions where its pair stands.
Merges are applied in ascending rank, each at all its positions at once, and
only the lists of the pairs beside a merge change.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listinglake.llm.arrow_rows import append_column, texts_of
from listinglake.llm.piece_table import PieceTable

END_OF_WORD = "</w>"


def printable_bytes() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class PairIndexEncoder:
    """Applies a vocabulary's merges to many words at once through a pair occurrence index."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.size = max(vocabulary.values()) + 1
        letters = printable_bytes()
        self.inner = np.array([vocabulary[c] for c in letters], np.int32)
        self.final = np.array([vocabulary[c + END_OF_WORD] for c in letters], np.int32)
        known = {*letters, *(c + END_OF_WORD for c in letters)}
        for left, right in merges:
            if left not in known or right not in known or left + right in known:
                raise ValueError(f"merge {left!r} {right!r} does not follow the merges that make its parts")
            known.add(left + right)
        left, right, made = (np.array([vocabulary[x] for x in parts], np.int64) for parts in
                             zip(*((a, b, a + b) for a, b in merges)))
        keys = left * self.size + right
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.pairs, self.made = keys, made.astype(np.int32)

    def _rank(self, pairs: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, or -1."""
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[at] == pairs, self.ranks[at], -1)

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        codes = np.frombuffer(b"".join(raw), np.uint8)
        ends = np.cumsum(lengths)
        n = len(codes)
        symbols = self.inner[codes].astype(np.int64)
        symbols[ends - 1] = self.final[codes[ends - 1]]
        after = np.arange(1, n + 1)          # next symbol of the same word, or n
        after[ends - 1] = n
        before = np.arange(-1, n - 1)        # previous symbol, or n
        before[ends - lengths] = n
        after, before = np.append(after, n), np.append(before, n)
        symbols = np.append(symbols, -1)     # position n holds no symbol

        postings: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def record(places: np.ndarray) -> None:
            left, right = symbols[places], symbols[after[places]]
            ranks = np.where((left >= 0) & (right >= 0), self._rank(left * self.size + right), -1)
            found = ranks >= 0
            ranks, places = ranks[found], places[found]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            ranks, places = ranks[order], places[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            bounds = [0, *cuts.tolist(), len(ranks)]
            for rank, a, b in zip(ranks[bounds[:-1]].tolist(), bounds, bounds[1:]):
                if rank in postings:
                    postings[rank].append(places[a:b])
                else:
                    postings[rank] = [places[a:b]]
                    heapq.heappush(active, rank)

        record(np.arange(n))
        while active:
            rank = heapq.heappop(active)
            lists = postings.pop(rank)
            places = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            left, right = divmod(int(self.pairs[rank]), self.size)
            follower = after[places]
            places = places[(symbols[places] == left) & (symbols[follower] == right)]
            if left == right and len(places) > 1:
                places = _without_overlaps(np.unique(places), after)
            if not len(places):
                continue
            follower = after[places]
            beyond = after[follower]
            symbols[places] = self.made[rank]
            symbols[follower] = -1
            after[places] = beyond
            before[beyond] = places
            before[n] = n
            previous = before[places]
            record(np.concatenate([places, previous[previous < n]]))
        kept = symbols[:n] >= 0
        counts = np.concatenate([[0], np.cumsum(kept)])
        return symbols[:n][kept].astype(np.int32), counts[ends] - counts[ends - lengths]


def _without_overlaps(places: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of pairs of equal symbols in a row, every second one from the left."""
    chained = np.concatenate([[False], after[places[:-1]] == places[1:]])
    run_start = np.maximum.accumulate(np.where(chained, 0, np.arange(len(places))))
    return places[(np.arange(len(places)) - run_start) % 2 == 0]


class WordEncoder:
    """Encodes with one vocabulary file of words that end in a mark.

    The file's strings of special tokens are single tokens wherever they
    stand in a text. Other text is brought to Unicode's composed form and to
    lower case, and white space only separates.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model.get("end_of_word_suffix") != END_OF_WORD:
            raise ValueError(f"{path} holds no vocabulary of words with an end mark")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.table = PieceTable(PairIndexEncoder(model["vocab"], merges), keep_spaces=False,
                                special=special, normalize=self.normalized)

    @staticmethod
    def normalized(text: str) -> str:
        text = unicodedata.normalize("NFC", text)
        # Lower-casing a whole string gives a sigma at a word's end another form than a lone one.
        return text.lower() if "Σ" not in text else "".join(map(str.lower, text))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker and vocabulary file."""
    return WordEncoder(path)


@lru_cache(maxsize=1)
def token_strings(path: str) -> np.ndarray:
    """The string of each token id of a vocabulary file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    strings = {i: s for s, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return np.array([strings.get(i, "") for i in range(max(strings) + 1)], object)


def encode_column(df: DataFrame, vocabulary: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text as an array of integers.

    ``vocabulary`` is a tokenizer file that every executor can open at that
    path. A null or empty text has no ids. A column already named ``into``
    is replaced.
    """
    df = df.drop(into)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = word_encoder(vocabulary)
        for batch in batches:
            done = 0
            for ids, counts in codec.table.encode_texts(texts_of(batch, text)):
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                values = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32()))
                yield append_column(batch.slice(done, len(counts)), into, values)
                done += len(counts)

    return df.mapInArrow(run, T.StructType([*df.schema, T.StructField(into, T.ArrayType(T.IntegerType()))]))


def decode_column(df: DataFrame, vocabulary: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the text that an array of token ids stands for; null or no ids give an empty text."""
    df = df.drop(into)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = token_strings(vocabulary)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                column = part.column(ids)
                decoded = pa.array([" ".join(strings[row.values.to_numpy()].tolist()) if row.is_valid else ""
                                    for row in column], pa.string())
                yield append_column(part, into, decoded)

    return df.mapInArrow(run, T.StructType([*df.schema, T.StructField(into, T.StringType())]))


def token_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the text they decode to.

    The ids are hashed as decimal numbers joined by single blanks. Null texts
    count as empty; repeated rows each give a row.
    """
    encoded = encode_column(documents.select("doc_id", "text"), vocabulary).select("doc_id", "token_ids")
    return decode_column(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
