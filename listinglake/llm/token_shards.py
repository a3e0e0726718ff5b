"""Token shards: a corpus's token ids as wavelet matrices in Parquet files.

A wavelet matrix stores a sequence of ids as one plane of bits per binary
digit. Counting the set bits before a position (rank) leads from plane to
plane, which gives the id at any position, how often an id occurs and where,
without unpacking the shard. A shard row holds the planes of some million
tokens with the ids and lengths of its documents.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from listinglake.llm.arrow_rows import texts_of
from listinglake.llm.piece_table import PieceTable
from listinglake.operators.joins import join_small
from listinglake.session import new_work_folder

SHARD_TOKENS = 1_000_000
END_ID = 2


class WaveletMatrix:
    """A sequence of non-negative ids below ``2 ** bits`` with access, rank and select."""

    def __init__(self, length: int, bits: int, planes: bytes):
        self.length, self.bits = length, bits
        self.planes = np.frombuffer(planes, np.uint8).reshape(bits, -1)
        ones = np.zeros((bits, self.planes.shape[1] + 1), np.int64)
        np.cumsum(np.bitwise_count(self.planes), axis=1, out=ones[:, 1:])
        self.ones = ones                      # set bits before each byte of a plane
        self.zeros = length - ones[:, -1]     # where the set half of the next plane starts

    @staticmethod
    def build(ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes = []
        values = ids.astype(np.uint32)
        for digit in reversed(range(bits)):
            is_set = (values >> np.uint32(digit)) & np.uint32(1) > 0
            planes.append(np.packbits(is_set).tobytes())
            values = np.concatenate([values[~is_set], values[is_set]])
        return WaveletMatrix(len(ids), bits, b"".join(planes))

    def _ones_before(self, plane: int, at: np.ndarray) -> np.ndarray:
        byte = at >> 3
        whole = np.append(self.planes[plane], np.uint8(0))[byte]
        return self.ones[plane][byte] + np.bitwise_count(whole & ~(np.uint8(255) >> (at & 7).astype(np.uint8)))

    def access(self, positions: np.ndarray) -> np.ndarray:
        """The ids at the given positions."""
        at, ids = np.asarray(positions, np.int64), np.zeros(len(positions), np.int64)
        for plane in range(self.bits):
            is_set = (self.planes[plane][at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 > 0
            ones = self._ones_before(plane, at)
            at = np.where(is_set, self.zeros[plane] + ones, at - ones)
            ids = 2 * ids + is_set
        return ids

    def ids(self) -> np.ndarray:
        """The whole sequence, with every plane unpacked once."""
        at, ids = np.arange(self.length, dtype=np.int32), np.zeros(self.length, np.uint32)
        for plane in range(self.bits):
            bits = np.unpackbits(self.planes[plane], count=self.length)
            moved = np.cumsum(bits, dtype=np.int32)
            moved = np.where(bits, np.int32(self.zeros[plane] - 1) + moved, np.arange(self.length, dtype=np.int32) - moved)
            ids = 2 * ids + bits[at]
            at = moved[at]
        return ids

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a token before ``end`` stand below the last plane."""
        first, last = np.array([0]), np.array([end])
        for plane in range(self.bits):
            ones = self._ones_before(plane, first), self._ones_before(plane, last)
            if token >> (self.bits - 1 - plane) & 1:
                first, last = self.zeros[plane] + ones[0], self.zeros[plane] + ones[1]
            else:
                first, last = first - ones[0], last - ones[1]
        return int(first[0]), int(last[0])

    def rank(self, token: int, end: int | None = None) -> int:
        """How often a token occurs before position ``end`` (in the whole sequence by default)."""
        first, last = self._range(token, self.length if end is None else end)
        return last - first

    def select(self, token: int) -> np.ndarray:
        """All positions of a token, in ascending order."""
        first, last = self._range(token, self.length)
        at = np.arange(first, last)
        for plane in reversed(range(self.bits)):
            bits = np.unpackbits(self.planes[plane], count=self.length)
            is_set = token >> (self.bits - 1 - plane) & 1
            at = np.flatnonzero(bits == is_set)[at - (self.zeros[plane] if is_set else 0)]
        return at


@lru_cache(maxsize=2)
def _byte_table(path: str) -> tuple[PieceTable, int]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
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

    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    bits = max(1, (tokenizer.get_vocab_size(with_added_tokens=True) - 1).bit_length())
    return PieceTable(encode, keep_spaces=True, special=special, max_pieces=1_000_000), bits


SHARD_SCHEMA = ("part int, number int, first_token long, doc_ids array<long>, lengths array<int>,"
                " n_tokens long, bits int, planes binary")


def write_token_shards(documents: DataFrame, vocabulary: str, folder: str, end_id: int = END_ID,
                       shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every whole text with a byte-level vocabulary file and write token shards.

    Documents are written in ascending order of ``doc_id`` (null ids first,
    ties by text), each followed by ``end_id``; a null text has only that id.
    A document longer than ``shard_tokens`` is a shard of its own. Texts are
    dealt to tasks by ranges of both sort columns, so one repeated id does
    not fill a task unless its texts are equal too, and no task holds more
    than one shard and one batch at a time.
    """
    order = [F.asc_nulls_first("doc_id"), F.xxhash64("text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, bits = _byte_table(vocabulary)
        part, number, written = TaskContext.get().partitionId(), 0, 0
        doc_ids, parts, size = [], [], 0

        def shard() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            row = {"part": part, "number": number, "first_token": written, "doc_ids": doc_ids,
                   "lengths": [len(p) for p in parts], "n_tokens": len(ids), "bits": bits,
                   "planes": WaveletMatrix.build(ids, bits).planes.tobytes()}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int32()), ("number", pa.int32()), ("first_token", pa.int64()),
                ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())),
                ("n_tokens", pa.int64()), ("bits", pa.int32()), ("planes", pa.binary())]))

        for batch in batches:
            names, at = batch.column("doc_id").to_pylist(), 0
            for ids, counts in table.encode_texts(texts_of(batch, "text")):
                for document in np.split(ids, np.cumsum(counts)[:-1]) if len(counts) else []:
                    if parts and size + len(document) + 1 > shard_tokens:
                        yield shard()
                        number, written = number + 1, written + size
                        doc_ids, parts, size = [], [], 0
                    doc_ids.append(names[at])
                    parts.append(np.append(document, np.int32(end_id)))
                    size, at = size + len(document) + 1, at + 1
        if parts:
            yield shard()

    (documents.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(run, SHARD_SCHEMA).write.option("compression", "zstd").parquet(folder))


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shards' rows; ``WaveletMatrix(n_tokens, bits, planes)`` opens one."""
    return spark.read.schema(SHARD_SCHEMA).parquet(folder)


def document_tokens(shards: DataFrame) -> DataFrame:
    """Each document's place in the token stream, length and checksum, read from the shards.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is
    taken over its ids as little-endian 32-bit integers.
    """
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    # One narrow row per writing task; the sum runs over those rows alone.
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("part_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                ids = WaveletMatrix(row["n_tokens"].as_py(), row["bits"].as_py(), row["planes"].as_buffer()).ids()
                lengths = row["lengths"].values.to_numpy()
                ends = np.cumsum(lengths, dtype=np.int64)
                raw = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ends), row["part"].as_py(), np.int32)), row["doc_ids"].values,
                     pa.array(row["first_token"].as_py() + ends - lengths), pa.array(lengths.astype(np.int64)),
                     pa.array(sums, pa.int64())], ["part", "doc_id", "offset", "n_tokens", "ids_crc32"])

    rows = shards.drop("number").mapInArrow(run, "part int, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return join_small(rows, starts, "part").select(
        "doc_id", (F.col("part_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def token_shard_report(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Write the documents' token shards to the shared folder and describe each document from them."""
    spark = documents.sparkSession
    folder = new_work_folder(spark, "token-shards")
    write_token_shards(documents, vocabulary, folder)
    return document_tokens(read_token_shards(spark, folder))
