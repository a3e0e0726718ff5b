"""A positional inverted index of a corpus, and benchmark passages found in it.

The index is stored in blocks of some hundred thousand words. A block holds,
for each of its terms, the ascending list of positions where it stands. A
phrase is found by taking the list of its rarest term in the block, shifted
by the term's place in the phrase, and intersecting it with the shifted
lists of the other terms, from rare to frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglake.llm.arrow_rows import text_parts, texts_of
from listinglake.llm.row_keys import row_key
from listinglake.llm.word_arrays import HASH_CHARS, code_points, hash_spans, text_slices, word_spans
from listinglake.session import new_work_folder

BLOCK_CHARS = 2_000_000
WINDOW_WORDS = 10
# Words between a phrase's rarest term and its other terms in a proximity match.
NEAR_WORDS = 20
# Most bytes of benchmark text that are sent to the tasks at once.
SLICE_BYTES = 8_000_000

INDEX_SCHEMA = ("keys array<long>, doc_ids array<long>, n_words array<int>, terms binary, counts binary,"
                " positions binary")
FOUND_SCHEMA = INDEX_SCHEMA + (", covered binary, exact array<struct<doc:int,item:string>>,"
                               " near array<struct<doc:int,item:string>>")
DOCUMENT_SCHEMA = "key long, doc_id long, n_words long, n_hit long, items array<string>, near_items array<string>"


@lru_cache(maxsize=1)
def _ascii_alphanumeric_or_beyond() -> np.ndarray:
    """Digits, letters and every character outside ASCII."""
    table = np.ones(0x110000, bool)
    table[:128] = [chr(c).isalnum() for c in range(128)]
    return table


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with A-Z in lower case, and the index of each text's first word."""
    words, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for first, last in text_slices(texts, HASH_CHARS):
        codes, offsets = code_points(texts[first:last])
        if not len(codes):
            counts.append(np.zeros(last - first, np.int64))
            continue
        starts, ends, firsts = word_spans(_ascii_alphanumeric_or_beyond(), codes, offsets)
        words.append(hash_spans(codes, starts, ends, fold_ascii_case=True))
        counts.append(np.diff(firsts))
    return np.concatenate(words), np.cumsum(np.concatenate(counts))


def word_count(text: str) -> Column:
    """Number of words in a text column, by the same rule as :func:`word_hashes`."""
    return F.regexp_count(text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))


def write_index(documents: DataFrame, folder: str) -> None:
    """Index every word of every text; ``key`` and ``doc_id`` go along with each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch, "text", BLOCK_CHARS):
                words, firsts = word_hashes(texts_of(part, "text"))
                order = np.argsort(words, kind="stable").astype(np.uint32)
                terms, counts = np.unique(words, return_counts=True)
                row = {"keys": part.column("key").to_pylist(), "doc_ids": part.column("doc_id").to_pylist(),
                       "n_words": np.diff(firsts).tolist(),
                       "terms": terms.tobytes(), "counts": counts.astype(np.uint32).tobytes(),
                       # Differences of ascending positions are small and compress well.
                       "positions": np.diff(order, prepend=np.uint32(0)).tobytes()}
                yield pa.RecordBatch.from_pylist([row], pa.schema([
                    ("keys", pa.list_(pa.int64())), ("doc_ids", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int32())),
                    ("terms", pa.binary()), ("counts", pa.binary()), ("positions", pa.binary())]))

    documents.select("key", "doc_id", "text").mapInArrow(run, INDEX_SCHEMA).write.option(
        "compression", "zstd").parquet(folder)


class Phrases:
    """The word windows of some benchmark items, as one table of term numbers."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.names = [name for name, _ in items]
        words, firsts = word_hashes([text or "" for _, text in items])
        self.terms, numbers = np.unique(words, return_inverse=True)
        rows, owners = [], []
        for item, (a, b) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist())):
            for start in range(a, max(b - window, a) + 1) if b > a else ():
                length = min(window, b - start)
                rows.append(np.pad(numbers[start:start + length], (0, window - length), constant_values=-1))
                owners.append(item)
        self.windows = np.array(rows, np.int64).reshape(-1, window)
        self.owners = owners
        self.lengths = (self.windows >= 0).sum(axis=1)


def search_block(phrases: Phrases, n_words: np.ndarray, terms: np.ndarray, counts: np.ndarray,
                 positions: np.ndarray, near: int) -> tuple[np.ndarray, set, set]:
    """Which words of a block are inside a phrase, and (document, item) pairs of exact and near matches."""
    covered = np.zeros(int(n_words.sum()) + 1, np.int32)
    ends = np.cumsum(n_words, dtype=np.int64)
    exact, close = set(), set()
    if not len(terms) or not len(phrases.windows):
        return covered[:-1] > 0, exact, close
    at = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    held = np.where(terms[at] == phrases.terms, counts[at], 0).astype(np.int64)
    lasts = np.cumsum(counts, dtype=np.int64)[at]
    frequency = np.where(phrases.windows >= 0, held[phrases.windows], np.iinfo(np.int64).max)
    for w in np.flatnonzero(frequency.min(axis=1) > 0).tolist():
        length = int(phrases.lengths[w])
        row = phrases.windows[w]
        order = np.argsort(frequency[w, :length], kind="stable").tolist()
        lists = {k: positions[lasts[row[k]] - held[row[k]]:lasts[row[k]]] for k in order}
        rarest = order[0]
        anchors = lists[rarest]
        documents = np.searchsorted(ends, anchors, "right")
        low = np.maximum(anchors - near, ends[documents] - n_words[documents])
        high = np.minimum(anchors + near, ends[documents] - 1)
        for k in order[1:]:
            found = np.searchsorted(lists[k], low)
            stay = (found < len(lists[k])) & (lists[k][np.minimum(found, len(lists[k]) - 1)] <= high)
            anchors, documents, low, high = anchors[stay], documents[stay], low[stay], high[stay]
            if not len(anchors):
                break
        close.update((d, phrases.owners[w]) for d in np.unique(documents).tolist())
        starts = anchors - rarest
        for k in order[1:]:
            if not len(starts):
                break
            found = np.minimum(np.searchsorted(lists[k], starts + k), len(lists[k]) - 1)
            starts = starts[lists[k][found] == starts + k]
        starts = starts[starts >= 0]
        documents = np.searchsorted(ends, starts, "right")
        inside = starts + length <= ends[documents]
        starts, documents = starts[inside], documents[inside]
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + length, -1)
        exact.update((d, phrases.owners[w]) for d in np.unique(documents).tolist())
    return np.cumsum(covered)[:-1] > 0, exact, close


def _search(blocks: DataFrame, items: list[tuple[str, str]], window: int, near: int, last: bool) -> DataFrame:
    """Add one slice of benchmark items to what was found in each block; the last search gives rows per document."""
    kept = ["keys", "doc_ids", "n_words", "terms", "counts", "positions"]
    before = "covered" in blocks.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases(items, window)
        pair = pa.list_(pa.struct([("doc", pa.int32()), ("item", pa.string())]))
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                n_words = row.column("n_words")[0].values.to_numpy()
                terms, counts, positions = (np.frombuffer(row.column(c)[0].as_buffer(), t) for c, t in (
                    ("terms", np.uint64), ("counts", np.uint32), ("positions", np.uint32)))
                covered, *found = search_block(phrases, n_words, terms, counts,
                                               np.cumsum(positions, dtype=np.uint32).astype(np.int64), near)
                found = [[{"doc": d, "item": phrases.names[i]} for d, i in pairs] for pairs in found]
                covered = np.packbits(covered)
                if before:
                    covered |= np.frombuffer(row.column("covered")[0].as_buffer(), np.uint8)
                    found = [f + row.column(c)[0].as_py() for f, c in zip(found, ("exact", "near"))]
                if last:
                    yield _per_document(row, n_words.astype(np.int64), covered, found)
                else:
                    yield pa.RecordBatch.from_arrays(
                        [*(row.column(c) for c in kept), pa.array([covered.tobytes()], pa.binary()),
                         pa.array([found[0]], pair), pa.array([found[1]], pair)], [*kept, "covered", "exact", "near"])

    return blocks.mapInArrow(run, DOCUMENT_SCHEMA if last else FOUND_SCHEMA)


def _per_document(block: pa.RecordBatch, n_words: np.ndarray, covered: np.ndarray, found: list[list[dict]]) -> pa.RecordBatch:
    """The documents of a block with the words that are covered and the items that were found."""
    bits = np.unpackbits(covered, count=n_words.sum())
    sums = np.concatenate([[0], np.cumsum(bits, dtype=np.int64)])
    ends = np.cumsum(n_words)
    lists = []
    for pairs in found:
        items = [set() for _ in n_words]
        for pair in pairs:
            items[pair["doc"]].add(pair["item"])
        lists.append(pa.array([sorted(i) for i in items], pa.list_(pa.string())))
    return pa.RecordBatch.from_arrays(
        [block.column("keys")[0].values, block.column("doc_ids")[0].values, pa.array(n_words),
         pa.array(sums[ends] - sums[ends - n_words]), *lists],
        ["key", "doc_id", "n_words", "n_hit", "items", "near_items"])


def find_passages(spark: SparkSession, folder: str, benchmark: DataFrame, window: int = WINDOW_WORDS,
                  near: int = NEAR_WORDS, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Search an index for every window of ``window`` words of every benchmark item.

    An item of fewer words is one window; one without words is never found.
    Per document: its words, how many lie in a found window, the items with
    exact windows, and those with a window whose words all stand within
    ``near`` words of its rarest one. The items go to the tasks in slices of
    about ``slice_bytes``, each searched in the same pass over the index.
    """
    benchmark = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"), "text")
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    slices = 1 + size // slice_bytes
    blocks = spark.read.schema(INDEX_SCHEMA).parquet(folder)
    for k in range(slices):
        part = benchmark.where(F.pmod(F.xxhash64("item", "text"), F.lit(slices)) == k).collect()
        blocks = _search(blocks, [tuple(r) for r in part], window, near, last=k == slices - 1)
    return blocks


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                  near: int = NEAR_WORDS) -> DataFrame:
    """How much of each document repeats benchmark passages.

    Words are runs of ASCII letters and digits and of all characters outside
    ASCII; A-Z count as lower case. Null texts have no words. Every input row
    gives a row; ``key`` is the hash of its ``doc_id`` and text.
    """
    folder = new_work_folder(documents.sparkSession, "phrase-index")
    write_index(documents.select(row_key().alias("key"), "doc_id", "text"), folder)
    return find_passages(documents.sparkSession, folder, benchmark, window, near).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"), "key")
