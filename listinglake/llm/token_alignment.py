"""Which tokens of two vocabularies cover the same text, and how often in the corpus.

Both tokenizers encode every whole text. Where tokens of both end at the same
byte and the next ones begin with a blank, the text is cut into windows, most
of them one word long. The same windows come back all the time, so a worker
aligns each one once and finds it again by its token ids.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.llm.arrow_rows import texts_of
from listinglake.llm.bpe_codec import printable_bytes
from listinglake.llm.piece_table import PieceTable
from listinglake.llm.word_arrays import hash_spans, mixed
from listinglake.operators.joins import join_small
from listinglake.session import new_work_folder

BLANK = "▁"  # stands for a blank in sentence pieces
MAX_PIECES, MAX_WINDOWS = 600_000, 600_000
ID_BITS = 20  # a pair of ids is one number: the first shifted by so many bits, plus the second
SCHEMA = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,"
          " pairs array<long>, times array<int>")


class Vocabulary:
    """A tokenizer with the bytes that each of its tokens stands for."""

    def __init__(self, table: PieceTable, tokens: list[bytes]):
        self.table = table
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.firsts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)
        self.blank_first = np.array([t[:1] == b" " for t in tokens])
        self.names = [str(k) for k in range(len(tokens))]

    def spelled(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of a sequence of tokens."""
        lengths = self.lengths[ids]
        shift = np.repeat(self.firsts[ids] - (np.cumsum(lengths) - lengths), lengths)
        return self.letters[shift + np.arange(len(shift))]


class BlankLedPieces(PieceTable):
    """Pieces of one or more blanks and what follows them; every text starts with a blank."""

    def _pieces(self, codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        blank = codes == 32
        starts = blank.copy()
        starts[1:] &= ~blank[:-1]
        starts[offsets[:-1][np.diff(offsets) > 0]] = True
        begins = np.flatnonzero(starts)
        return begins, np.append(begins[1:], len(codes))


def byte_level_vocabulary(path: str) -> Vocabulary:
    """A byte-level tokenizer file; strings of special tokens count as plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        for first in range(0, len(pieces), 20_000):
            for coded in tokenizer.encode_batch_fast(pieces[first:first + 20_000], add_special_tokens=False):
                part = coded.ids
                ids += part
                counts.append(len(part))
        return np.array(ids, np.int32), np.array(counts, np.int64)

    byte_of = {letter: byte for byte, letter in enumerate(printable_bytes())}
    tokens = [b""] * tokenizer.get_vocab_size(with_added_tokens=True)
    special = tokenizer.get_added_tokens_decoder()
    for token, number in tokenizer.get_vocab(with_added_tokens=True).items():
        tokens[number] = token.encode() if number in special else bytes(byte_of[c] for c in token)
    return Vocabulary(PieceTable(encode, keep_spaces=True, special={}, max_pieces=MAX_PIECES), tokens)


def sentence_piece_vocabulary(path: str) -> Vocabulary:
    """A sentence-piece model that puts a blank before every text.

    None of its pieces may have a blank after another character, so that no
    merge crosses the blanks before a word.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    if any(BLANK in name.lstrip(BLANK) for name in names):
        raise ValueError(f"{path} has pieces that go on after a word's end")
    single_blank = model.piece_to_id(BLANK)

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # The model adds the first blank itself, but not to an empty text.
        coded = [ids or [single_blank] for ids in model.encode([p[1:] for p in pieces], num_threads=1)]
        return (np.array([i for ids in coded for i in ids], np.int32),
                np.fromiter(map(len, coded), np.int64, len(coded)))

    tokens = [bytes([int(name[1:-1], 16)]) if model.is_byte(k) else name.replace(BLANK, " ").encode()
              for k, name in enumerate(names)]
    return Vocabulary(BlankLedPieces(encode, keep_spaces=True, special={}, max_pieces=MAX_PIECES), tokens)


def _gather(values: np.ndarray, firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` with these starts and lengths, one after the other."""
    shift = np.repeat(firsts - (np.cumsum(lengths) - lengths), lengths)
    return values[shift + np.arange(len(shift))]


class Aligner:
    """Alignments of the windows seen so far, held in flat arrays and found by a hash of their token ids."""

    def __init__(self, first: Vocabulary, second: Vocabulary, max_windows: int = MAX_WINDOWS):
        self.first, self.second, self.max_windows = first, second, max_windows
        self.clear()

    def clear(self) -> None:
        self.hashes, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.pairs, self.firsts = np.zeros(0, np.int64), np.zeros(1, np.int64)
        self.n_groups, self.texts = np.zeros(0, np.int64), []

    def _learn(self, hashes: np.ndarray, a: np.ndarray, a_counts: np.ndarray, b: np.ndarray, b_counts: np.ndarray) -> None:
        """Align new windows, given as all their tokens and the number of tokens of each."""
        a_ends, b_ends = np.cumsum(self.first.lengths[a]), np.cumsum(self.second.lengths[b])
        low = np.searchsorted(b_ends, a_ends - self.first.lengths[a], "right")
        high = np.searchsorted(b_ends - self.second.lengths[b], a_ends, "left")
        touching = high - low
        pairs = (np.repeat(a.astype(np.int64), touching) << ID_BITS) + _gather(b, low, touching)
        links = np.diff(np.concatenate([[0], np.cumsum(touching)])[np.concatenate([[0], np.cumsum(a_counts)])])

        partner = np.searchsorted(b_ends, a_ends)
        shared = np.flatnonzero(b_ends[partner] == a_ends)
        a_names = [self.first.names[k] for k in a.tolist()]
        b_names = [self.second.names[k] for k in b.tolist()]
        groups, i, j = [], 0, 0
        for i_end, j_end in zip((shared + 1).tolist(), (partner[shared] + 1).tolist()):
            groups.append(",".join(a_names[i:i_end]) + "|" + ",".join(b_names[j:j_end]))
            i, j = i_end, j_end
        bounds = np.searchsorted(shared, np.cumsum(a_counts) - 1, "left") + 1
        last = 0
        for bound in bounds.tolist():
            self.texts.append(";".join(groups[last:bound]))
            last = bound

        rows = np.arange(len(hashes)) + len(self.n_groups)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.rows = np.insert(self.hashes, at, hashes), np.insert(self.rows, at, rows)
        self.pairs = np.concatenate([self.pairs, pairs])
        self.firsts = np.concatenate([self.firsts, self.firsts[-1] + np.cumsum(links)])
        self.n_groups = np.concatenate([self.n_groups, np.diff(bounds, prepend=0)])

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The windows of texts one after the other, as rows of this table, and the byte at which each ends."""
        if not len(a):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        if len(self.hashes) > self.max_windows:
            self.clear()
        a_ends, b_ends = np.cumsum(self.first.lengths[a]), np.cumsum(self.second.lengths[b])
        partner = np.searchsorted(b_ends, a_ends)
        blank_next = np.append(self.first.blank_first[a[1:]], True)
        blank_after = np.append(self.second.blank_first[b[1:]], True)
        cuts = np.flatnonzero((b_ends[partner] == a_ends) & blank_next & blank_after[partner])
        a_bounds, b_bounds = np.concatenate([[0], cuts + 1]), np.concatenate([[0], partner[cuts] + 1])
        hashes = mixed(hash_spans(a, a_bounds[:-1], a_bounds[1:]) * np.uint64(3) + hash_spans(b, b_bounds[:-1], b_bounds[1:]))
        distinct, where, index = np.unique(hashes, return_index=True, return_inverse=True)
        known = np.isin(distinct, self.hashes, assume_unique=True)
        if not known.all():
            new = where[~known]
            a_counts, b_counts = np.diff(a_bounds)[new], np.diff(b_bounds)[new]
            self._learn(distinct[~known], _gather(a, a_bounds[new], a_counts), a_counts,
                        _gather(b, b_bounds[new], b_counts), b_counts)
        return self.rows[np.searchsorted(self.hashes, distinct)][index], a_ends[cuts]


def _same_bytes(vocabulary: Vocabulary, ids: np.ndarray, counts: np.ndarray, raw: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which texts, given as their joined bytes and where each ends, are spelled exactly by their tokens."""
    spelled = vocabulary.spelled(ids)
    if np.array_equal(spelled, raw):
        return np.ones(len(counts), bool)
    stops = np.concatenate([[0], np.cumsum(vocabulary.lengths[ids])])[np.cumsum(counts)]
    return np.array([np.array_equal(spelled[s:t], raw[u:v]) for s, t, u, v in zip(
        [0, *stops[:-1].tolist()], stops.tolist(), [0, *ends[:-1].tolist()], ends.tolist())], bool)


@lru_cache(maxsize=1)
def _aligner(byte_level: str, sentence_pieces: str) -> Aligner:
    return Aligner(byte_level_vocabulary(byte_level), sentence_piece_vocabulary(sentence_pieces))


def aligned_texts(documents: DataFrame, byte_level: str, sentence_pieces: str) -> DataFrame:
    """Tokens, groups and links of every text.

    A blank is put before the text. Bytes at which tokens of both
    vocabularies end cut a text into groups; ``groups_sha256`` digests their
    ids. A link is a token of each vocabulary with common bytes: ``pairs``
    has the distinct ones, two ids in one number, and ``times`` how often each
    occurs. Texts that are null, empty or not spelled exactly by their tokens
    have none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, sentence_pieces)
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts, at = [" " + t if t else "" for t in texts_of(batch, "text")], 0
            coded = zip(aligner.first.table.encode_texts(texts), aligner.second.table.encode_texts(texts))
            for (a, a_counts), (b, b_counts) in coded:
                n = len(a_counts)
                part = [t.encode() for t in texts[at:at + n]]
                raw, ends = np.frombuffer(b"".join(part), np.uint8), np.cumsum([len(t) for t in part])
                exact = (_same_bytes(aligner.first, a, a_counts, raw, ends)
                         & _same_bytes(aligner.second, b, b_counts, raw, ends))
                if not exact.all():
                    a, b = a[np.repeat(exact, a_counts)], b[np.repeat(exact, b_counts)]
                    a_counts, b_counts = a_counts * exact, b_counts * exact
                    ends = np.cumsum([len(t) * e for t, e in zip(part, exact.tolist())])
                rows, window_ends = aligner.align(a, b)
                bounds = np.concatenate([[0], np.searchsorted(window_ends, ends, "right")])
                counts = aligner.firsts[rows + 1] - aligner.firsts[rows]
                links = np.concatenate([[0], np.cumsum(counts)])[bounds]
                groups = np.concatenate([[0], np.cumsum(aligner.n_groups[rows])])[bounds]
                keys = _gather(aligner.pairs, aligner.firsts[rows], counts)
                keys += np.repeat(np.arange(n) << 2 * ID_BITS, np.diff(links))
                keys, times = np.unique(keys, return_counts=True)
                offsets = pa.array(np.searchsorted(keys >> 2 * ID_BITS, np.arange(n + 1)).astype(np.int32))
                pairs = keys & ((1 << 2 * ID_BITS) - 1)
                chosen = [aligner.texts[k] for k in rows.tolist()]
                digests = [hashlib.sha256(";".join(chosen[s:t]).encode()).hexdigest() if t > s else ""
                           for s, t in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(n) + number), batch.column("doc_id").slice(at, n), pa.array(a_counts),
                     pa.array(b_counts), pa.array(np.diff(groups)), pa.array(np.diff(links)), pa.array(digests, pa.string()),
                     pa.ListArray.from_arrays(offsets, pa.array(pairs)),
                     pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32)))],
                    ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])
                at, number = at + n, number + n

    return documents.select("doc_id", "text").mapInArrow(run, SCHEMA)


def alignment_report(documents: DataFrame, byte_level: str, sentence_pieces: str) -> DataFrame:
    """How well the links of each document agree with those of the whole corpus.

    A linked pair of ids counts once per document that has it. ``count_sum``
    adds up these counts over a document's links, and ``n_best`` are its links
    whose first token is linked with no other one in more documents. Every
    input row gives a row, repeated ones included, and counts as a document.
    """
    spark = documents.sparkSession
    folder = new_work_folder(spark, "aligned-texts")
    aligned_texts(documents, byte_level, sentence_pieces).write.option("compression", "zstd").parquet(folder)
    texts = spark.read.schema(SCHEMA).parquet(folder)
    held = texts.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    highest = held.groupBy(F.shiftright("pair", ID_BITS).alias("a")).agg(F.max("documents").alias("highest"))
    held = held.withColumn("a", F.shiftright("pair", ID_BITS)).join(highest, "a").select(
        "pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))
    links = texts.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").cast("long").alias("times"))
    scores = join_small(links, held, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    return texts.drop("pairs", "times").join(scores, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
