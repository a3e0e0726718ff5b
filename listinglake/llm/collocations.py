"""Phrases whose words stand together more often than apart, per language.

First the words are counted, since a frequent phrase has only frequent words;
these get numbers. Every frequent word then leads a window of the frequent words
after it, which ends where its piece of text does. The windows are sent once, as
numbers, to the task of their first two words. In sorted order there, all windows
with the same beginning lie together, which gives the counts of all shorter
phrases as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from listinglake.llm.arrow_rows import texts_of
from listinglake.llm.word_arrays import code_points, hash_spans, mixed, text_slices, word_spans
from listinglake.operators.joins import join_small, materialize

LONGEST = 4
LEAST_COUNT = 30
TOP_PHRASES = 2000
NO_LANGUAGE = "und"
# Characters that end a piece of text; a blank or tab only ends a word.
BREAKS = [*map(ord, ".,;:!?"), *range(0x0A, 0x0E)]
# Parts that rank their own phrases before the best of a language are merged.
RANKING_PARTS = 256
# Bytes of rows that are unpacked, and characters whose words are hashed, at once.
UNPACKED_BYTES = 4_000_000
SLICE_CHARS = 250_000
NUMBERS = [f"w{k}" for k in range(1, LONGEST + 1)]
# A window of four words as two numbers, and how often it occurs.
WINDOW = ["first_two", "last_two", "n"]


@lru_cache(maxsize=1)
def _character_kinds() -> tuple[np.ndarray, np.ndarray]:
    """Which characters belong to words, and which end a piece of text."""
    ends_piece = np.zeros(0x110000, bool)
    ends_piece[BREAKS] = True
    in_words = ~ends_piece
    in_words[[0x20, 0x09]] = False
    return in_words, ends_piece


def _word_slices(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Slices of the texts of one language, a few rows at a time so that a batch is never unpacked whole.

    Each has the language, the joined text, the words' starts, ends and
    hashes, and whether the next word stands in the same piece.
    """
    rows = max(1, batch.num_rows * UNPACKED_BYTES // max(1, batch.nbytes))
    for first in range(0, batch.num_rows, rows):
        yield from _word_slices_of_rows(batch.slice(first, rows))


def _word_slices_of_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    in_words, ends_piece = _character_kinds()
    texts, languages = texts_of(batch, "text"), batch.column("lang").to_pylist()
    for language in sorted(set(languages)):
        own = [t for t, x in zip(texts, languages) if x == language and t]
        salt = np.frombuffer(language.encode().ljust(8, b"\0")[:8], np.uint64)
        for first, last in text_slices(own, SLICE_CHARS):
            codes, offsets = code_points(own[first:last])
            starts, ends, firsts = word_spans(in_words, codes, offsets)
            if not len(starts):
                continue
            breaks = np.concatenate([[0], np.cumsum(ends_piece[codes], dtype=np.int64)])
            joined = np.zeros(len(starts), bool)
            joined[:-1] = breaks[ends[:-1]] == breaks[starts[1:]]
            joined[firsts[1:][firsts[1:] > 0] - 1] = False
            hashes = mixed(hash_spans(codes, starts, ends, fold_ascii_case=True) + salt)
            yield language, "".join(own[first:last]), starts, ends, hashes, joined


def _distinct(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct row of hashes first occurs, and how often it does."""
    key = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        key = mixed(key + column)
    _, where, counts = np.unique(key, return_index=True, return_counts=True)
    return where, counts


def word_counts(documents: DataFrame, least: int) -> DataFrame:
    """How often words occur: ``hash`` and ``n`` of the frequent ones, and ``lang`` and ``n`` of all words of a language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, _, starts, _, hashes, _ in _word_slices(batch):
                words, counts = np.unique(hashes.view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] + [None] * len(words), pa.string()),
                     pa.array(np.append(0, words), mask=np.arange(len(words) + 1) == 0),
                     pa.array(np.append(len(starts), counts), pa.int64())], ["lang", "hash", "n"])

    sums = documents.mapInArrow(run, "lang string, hash long, n long").groupBy("lang", "hash").agg(F.sum("n").alias("n"))
    return materialize(sums.where(F.col("lang").isNotNull() | (F.col("n") >= least)))


def _numbered(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The number of each word, from 1 in the order of the ``known`` hashes; 0 for a word that is not frequent."""
    if not len(known):
        return np.zeros(len(hashes), np.int64)
    own = hashes.view(np.int64)
    places = np.minimum(np.searchsorted(known, own), len(known) - 1)
    return np.where(known[places] == own, places + 1, 0)


def spell_words(documents: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """``number``, ``lang``, ``word`` and ``n`` of the frequent words; a task cuts each out of its texts once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, totals = vocabulary.value
        spelled = np.zeros(len(known) + 1, bool)
        spelled[0] = True
        for batch in batches:
            for language, text, starts, ends, hashes, _ in _word_slices(batch):
                numbers = _numbered(hashes, known)
                new = np.flatnonzero(~spelled[numbers])
                numbers, firsts = np.unique(numbers[new], return_index=True)
                spelled[numbers] = True
                words = [text[s:e].encode().lower() for s, e in zip(
                    starts[new[firsts]].tolist(), ends[new[firsts]].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers), pa.array([language] * len(words), pa.string()),
                     pa.array(words, pa.binary()).cast(pa.string()), pa.array(totals[numbers - 1])],
                    ["number", "lang", "word", "n"])

    return documents.mapInArrow(run, "number long, lang string, word string, n long").dropDuplicates(["number"])


def lead_windows(documents: DataFrame, vocabulary: Broadcast, bits: int) -> DataFrame:
    """The windows of two to four frequent words of each slice, as numbers of ``bits`` bits with 0 as padding."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, hashes, joined in _word_slices(batch):
                numbers = _numbered(hashes, vocabulary.value[0])
                words = [numbers]
                for k in range(1, LONGEST):
                    inside = (words[-1] > 0) & np.append(joined[k - 1:], np.zeros(k - 1, bool))[:len(numbers)]
                    words.append(np.where(inside, np.append(numbers[k:], np.zeros(k, np.int64))[:len(numbers)], 0))
                leads = np.flatnonzero(words[1])
                w1, w2, w3, w4 = (w[leads] for w in words)
                pairs = [w1 << bits | w2, w3 << bits | w4]
                where, counts = _distinct([p.view(np.uint64) for p in pairs])
                yield pa.RecordBatch.from_arrays([*(pa.array(p[where]) for p in pairs), pa.array(counts, pa.int64())], WINDOW)

    return documents.mapInArrow(run, ", ".join(f"{c} long" for c in WINDOW))


def frequent_beginnings(windows: DataFrame, bits: int, least: int) -> DataFrame:
    """The beginnings of two words and more that windows share at least ``least`` times: their numbers and ``n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last beginning of each length can go on in the next batch.
        last = {length: np.zeros((3, 0), np.int64) for length in range(2, LONGEST + 1)}
        for batch in chain(batches, [None]):
            rows = np.zeros((3, 0), np.int64) if batch is None else np.stack([batch.column(c).to_numpy() for c in WINDOW])
            for length in last:
                cut = (LONGEST - length) * bits
                own = np.hstack([last[length], [rows[0], rows[1] >> cut << cut, rows[2]]])
                if not own.shape[1]:
                    continue
                starts = np.flatnonzero(np.append(True, (own[:2, 1:] != own[:2, :-1]).any(axis=0)))
                sums = np.vstack([own[:2, starts], np.add.reduceat(own[2], starts)])
                if batch is not None:
                    sums, last[length] = sums[:, :-1], sums[:, -1:]
                first_two, last_two, n = sums
                numbers = [first_two >> bits, first_two & mask, last_two >> bits, last_two & mask]
                found = (n >= least) & (numbers[length - 1] > 0)
                yield pa.RecordBatch.from_arrays([pa.array(c[found]) for c in [*numbers, n]], [*NUMBERS, "n"])

    mask = (1 << bits) - 1
    dealt = windows.repartition("first_two").sortWithinPartitions("first_two", "last_two")
    return dealt.mapInArrow(run, ", ".join(f"{c} long" for c in [*NUMBERS, "n"]))


def phrase_counts(documents: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """How often every frequent phrase of up to four words occurs in each language.

    Returns ``lang``, ``words`` and ``n``. The row without words has the
    number of all words of its language. Of the words, only the hashes and
    counts of the frequent ones pass through the driver.
    """
    documents = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    counts = word_counts(documents, least)
    frequent = counts.where("hash is not null").select("hash", "n").toArrow()
    hashes, totals = (frequent.column(c).to_numpy() for c in ("hash", "n"))
    order = np.argsort(hashes)
    vocabulary = documents.sparkSession.sparkContext.broadcast((hashes[order], totals[order]))
    bits = len(hashes).bit_length()

    words = materialize(spell_words(documents, vocabulary))
    phrases = frequent_beginnings(lead_windows(documents, vocabulary, bits), bits, least)
    for k, column in enumerate(NUMBERS):
        spelling = words.select(F.col("number").alias(column), F.col("word").alias(f"word{k}"), *(["lang"] if k == 0 else []))
        phrases = join_small(phrases, spelling, column, "left")
    spelled = F.array_compact(F.array(*[f"word{k}" for k in range(LONGEST)]))
    no_words = F.array().cast("array<string>")
    return (counts.where("hash is null").select("lang", no_words.alias("words"), "n")
            .union(words.select("lang", F.array("word"), "n"))
            .union(phrases.select("lang", spelled, "n")))


def _parts(words: Column, longest: int = LONGEST) -> Column:
    """Both parts of a phrase for every place where it can be cut."""
    cuts = F.sequence(F.lit(1), F.size(words) - 1)
    return F.flatten(F.transform(cuts, lambda k: F.array(
        F.struct(k.alias("cut"), F.lit(True).alias("leads"), F.slice(words, 1, k).alias("words")),
        F.struct(k.alias("cut"), F.lit(False).alias("leads"), F.slice(words, k + 1, longest).alias("words")))))


def _inner_phrases(words: Column) -> Column:
    """All shorter phrases of at least two words that stand inside a phrase of three words or more."""
    return F.flatten(F.transform(F.sequence(F.lit(2), F.size(words) - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.size(words) - length + 1), lambda start: F.slice(words, start, length))))


def collocations(documents: DataFrame, least: int = LEAST_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language whose words most belong together.

    Words have A-Z in lower case and lie between blanks, tabs, line ends and
    ``.,;:!?``; a phrase has two to four of them and goes over no line end or
    such mark. One with ``a`` occurrences, ``least`` at the fewest, whose
    parts occur ``l`` and ``r`` times scores ``2000000 * a / (l + r)``,
    rounded down, at the cut where that is lowest. Phrases that mostly (80%)
    occur inside one longer phrase are left out. ``n`` is the number of the
    language's words. A null language is ``und``; null and empty texts have
    no words. Repeated rows count each time.
    """
    counts = materialize(phrase_counts(documents, least))
    totals = counts.where(F.size("words") == 0).select("lang", "n")
    frequent = counts.where(F.size("words") > 0)
    phrases = frequent.where(F.size("words") > 1).withColumnRenamed("n", "a")

    parts = phrases.select("lang", F.col("words").alias("phrase"), "a", F.explode(_parts(F.col("words"))).alias("part")).select(
        "lang", "phrase", "a", "part.*")
    by_cut = join_small(parts, frequent, ["lang", "words"]).groupBy("lang", "phrase", "a", "cut").agg(
        F.max(F.when(F.col("leads"), F.col("n"))).alias("l"), F.max(F.when(~F.col("leads"), F.col("n"))).alias("r"))
    score = F.expr("2000000 * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + r)")
    scored = by_cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    around = (phrases.where(F.size("words") > 2)
              .select("lang", F.explode(_inner_phrases(F.col("words"))).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    mostly_inside = F.expr("100 * cast(longer as decimal(19, 0)) >= 80 * cast(a as decimal(19, 0))")
    chosen = (scored.join(around, ["lang", "phrase"], "left").where(~F.coalesce(mostly_inside, F.lit(False)))
              .select("lang", F.array_join("phrase", " ").alias("phrase"), "a", "best.l", "best.r", "best.score"))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    best = (chosen.withColumn("part", part)
            .withColumn("rank", F.row_number().over(W.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top))
    return join_small(best, totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
