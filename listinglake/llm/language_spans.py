"""Languages of texts, word by word.

The script of a word narrows its candidate languages. Letter trigrams then
score the word in each of them, and the best path through all words, with a
penalty for every change of language, labels the spans of a mixed text.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listinglake.llm.arrow_rows import append_column, texts_of
from listinglake.llm.word_arrays import LETTER, code_points, mixed, text_slices, unicode_classes, word_spans
from listinglake.operators.joins import join_small, materialize

BUCKETS = 1 << 16
SWITCH_PENALTY = 8.0
SAMPLE_DOCUMENTS = 4000
LEAST_PER_LANGUAGE = 100
UNKNOWN = "und"
# First and last code points of scripts; every other letter counts as script 0.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)], "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)], "Armenian": [(0x530, 0x58F)], "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F)], "Devanagari": [(0x900, 0x97F)], "Bengali": [(0x980, 0x9FF)],
    "Thai": [(0xE00, 0xE7F)], "Georgian": [(0x10A0, 0x10FF)], "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)], "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
}


@lru_cache(maxsize=1)
def _letter_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per code point: is it a letter, its lower-case form, and its script."""
    letters = unicode_classes() == LETTER
    lower = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for code in np.flatnonzero(letters).tolist():
        small = chr(code).lower()
        lower[code] = ord(small) if len(small) == 1 else code
    scripts = np.zeros(sys.maxunicode + 1, np.uint8)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            scripts[first:last + 1] = number
    return letters, lower, scripts


def _trigrams(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the trigram around every letter, and where each word's letters begin among them."""
    letters, lower, _ = _letter_tables()
    inside = np.where(letters[codes], lower[codes], 0).astype(np.uint64)
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[starts], after[ends - 1] = 0, 0
    within = inside > 0
    keys = mixed((before << np.uint64(42)) | (inside << np.uint64(21)) | after)[within]
    lengths = ends - starts
    return (keys & np.uint64(BUCKETS - 1)).astype(np.int64), np.cumsum(lengths) - lengths


@dataclass
class LanguageModel:
    """Log-probabilities of trigram buckets per language, and the scripts each is written in."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray

    @staticmethod
    def fit(rows: list[tuple[str, str]]) -> LanguageModel:
        """Learn from pairs of text and language."""
        languages = sorted({language for _, language in rows})
        counts = np.full((len(languages), BUCKETS), 0.1)
        scripts = np.zeros((len(languages), len(SCRIPTS) + 1))
        letters, _, script_of = _letter_tables()
        for number, language in enumerate(languages):
            texts = [text for text, known in rows if known == language]
            for first, last in text_slices(texts):
                codes, offsets = code_points(texts[first:last])
                if not len(codes):
                    continue
                starts, ends, _ = word_spans(letters, codes, offsets)
                if len(starts):
                    counts[number] += np.bincount(_trigrams(codes, starts, ends)[0], minlength=BUCKETS)
                    scripts[number] += np.bincount(script_of[codes[starts]], minlength=len(SCRIPTS) + 1)
        weights = np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32)
        common = scripts >= 0.01 * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
        return LanguageModel(languages, np.ascontiguousarray(weights), common)

    def word_scores(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How much worse than the best candidate each language fits each word."""
        buckets, firsts = _trigrams(codes, starts, ends)
        scores = np.add.reduceat(self.weights[buckets], firsts, axis=0)
        candidates = self.scripts.T[_letter_tables()[2][codes[starts]]]
        candidates |= ~candidates.any(axis=1, keepdims=True)
        scores = np.where(candidates, scores, -1e6)
        return np.maximum(scores - scores.max(axis=1, keepdims=True), -50)


def best_path(scores: np.ndarray, firsts: np.ndarray, penalty: float) -> np.ndarray:
    """The best language per word, for many texts side by side.

    ``firsts`` has the index of each text's first word and the total. At
    every step all texts that still have words go on by one word.
    """
    lengths = np.diff(firsts)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = firsts[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(int(lengths.max(initial=0))), "left")
    total = np.zeros((len(order), scores.shape[1]))
    switched = np.zeros(scores.shape, bool)
    leader = np.zeros(len(scores), np.int16)
    for step, n in enumerate(active.tolist()):
        at = begins[:n] + step
        top = total[:n].max(axis=1, keepdims=True)
        leader[at] = total[:n].argmax(axis=1)
        switched[at] = total[:n] < top - penalty
        total[:n] = np.maximum(total[:n], top - penalty) + scores[at]
    path = np.zeros(len(scores), np.int16)
    state = total.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = begins[:n] + step
        path[at] = state[:n]
        state[:n] = np.where(switched[at, state[:n]], leader[at], state[:n])
    return path


def label_languages(documents: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` to texts.

    ``lang_spans`` lists language, start and end (in characters, exclusive)
    of each span. ``lang_pred`` is the language with most letters and
    ``score`` its share. A text that is null or has no letter is ``und``
    with score 0. Columns of those names are replaced.
    """
    documents = documents.drop("lang_pred", "score", "lang_spans")
    span = pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    names = [*model.languages, UNKNOWN]

    def slice_labels(texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[list[dict]]]:
        codes, offsets = code_points(texts)
        if not len(codes) or not model.languages:
            return np.full(len(texts), len(names) - 1), np.zeros(len(texts)), [[] for _ in texts]
        starts, ends, firsts = word_spans(_letter_tables()[0], codes, offsets)
        if not len(starts):
            return np.full(len(texts), len(names) - 1), np.zeros(len(texts)), [[] for _ in texts]
        path = best_path(model.word_scores(codes, starts, ends), firsts, penalty)
        text = np.repeat(np.arange(len(texts)), np.diff(firsts))
        letters = np.bincount(text * len(names) + path, ends - starts, len(texts) * len(names)).reshape(-1, len(names))
        totals = letters.sum(axis=1)
        chosen = np.where(totals > 0, letters.argmax(axis=1), len(names) - 1)
        cuts = np.flatnonzero(np.concatenate([[True], (path[1:] != path[:-1]) | (text[1:] != text[:-1])]))
        lasts = np.append(cuts[1:], len(path)) - 1
        spans = [[] for _ in texts]
        for t, l, a, b in zip(text[cuts].tolist(), path[cuts].tolist(), (starts[cuts] - offsets[text[cuts]]).tolist(),
                              (ends[lasts] - offsets[text[cuts]]).tolist()):
            spans[t].append({"lang": names[l], "start": a, "end": b})
        return chosen, letters.max(axis=1) / np.maximum(totals, 1), spans

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch, "text")
            for first, last in text_slices(texts):
                chosen, shares, spans = slice_labels(texts[first:last])
                part = append_column(batch.slice(first, last - first), "lang_pred",
                                     pa.array([names[k] for k in chosen.tolist()], pa.string()))
                part = append_column(part, "score", pa.array(shares, pa.float64()))
                yield append_column(part, "lang_spans", pa.array(spans, pa.list_(span)))

    return documents.mapInArrow(run, T.StructType([
        *documents.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
        T.StructField("lang_spans", T.ArrayType(T.StructType([
            T.StructField("lang", T.StringType()), T.StructField("start", T.IntegerType()),
            T.StructField("end", T.IntegerType())])))]))


def fit_on_sample(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Fit on a sample of whole texts of every language, chosen by hash.

    The languages share ``sample_documents`` equally, but each may have
    ``LEAST_PER_LANGUAGE``. About that many texts of a language are used, all
    if it has fewer, and always the one with the lowest hash, so that no
    language is missed. Repeated rows count once.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "doc_id", "text"), 11)
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang", place.alias("place"))
    languages = materialize(labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("lowest")))
    each = max(sample_documents // max(languages.count(), 1), LEAST_PER_LANGUAGE)
    share = F.least(F.lit(each) / F.col("n"), F.lit(1.0))
    last = F.greatest("lowest", (share * float(2 ** 53)).cast("long"))
    chosen = join_small(labelled, languages.select("lang", last.alias("last")), "lang").where("place <= last")
    return LanguageModel.fit([(r.text, r.lang) for r in chosen.dropDuplicates(["lang", "place"]).collect()])


def document_languages(documents: DataFrame) -> DataFrame:
    """Predict every document's language with a quarter of the documents held out from training.

    A document is held out if the checksum of its id leaves 2 modulo 4.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_on_sample(documents.where(~held_out & F.col("doc_id").isNotNull()))
    return label_languages(documents.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score", F.size("lang_spans").alias("n_spans"))
