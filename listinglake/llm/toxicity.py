"""Toxic texts by a linear classifier over character n-grams.

Each n-gram is weighed by its naive Bayes log-count ratio: how much more often
texts labelled toxic hold it than others. A logistic regression on these
scaled features then learns how far each can be trusted. A text counts its
distinct n-grams, so a few insults tell in a long text as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listinglake.llm.arrow_rows import append_column, texts_of
from listinglake.llm.word_arrays import character_values, code_points, mixed, text_slices
from listinglake.operators.joins import join_small, materialize

SIZES = (3, 4, 5)
BUCKETS = 1 << 18
# Most labelled texts of each class that are learned from, and the longest of them in characters.
SAMPLE_TEXTS, SAMPLE_CHARS = 1000, 200_000
# N-grams in fewer sample texts, or about as common in both classes, are left out.
LEAST_TEXTS, LEAST_RATIO = 4, 1.0


def _buckets(codes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, where n-grams start that lie within one text, and their buckets."""
    letters = character_values(False)[codes]
    room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(codes))
    rolling = letters
    for size in range(2, max(SIZES) + 1):
        rolling = rolling[:-1] * np.uint64(0x9E3779B97F4A7C15) + letters[size - 1:]
        if size in SIZES:
            starts = np.flatnonzero(room[:len(rolling)] >= size)
            yield starts, (mixed(rolling[starts]) & np.uint64(BUCKETS - 1)).astype(np.int64)


def distinct_ngrams(texts: list[str], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text as text numbers and buckets; only those ``wanted``, if given."""
    codes, offsets = code_points([t.lower() for t in texts])
    found = [np.zeros(0, np.int64)]
    for starts, buckets in _buckets(codes, offsets) if len(codes) else ():
        if wanted is not None:
            kept = wanted[buckets]
            starts, buckets = starts[kept], buckets[kept]
        found.append((np.searchsorted(offsets, starts, "right") - 1) * BUCKETS + buckets)
    keys = np.unique(np.concatenate(found))
    return keys // BUCKETS, keys % BUCKETS


@dataclass
class ToxicityModel:
    """What the presence of each n-gram adds to the log-odds of a text being toxic."""

    weights: np.ndarray
    bias: float

    @staticmethod
    def fit(rows: list[tuple[str, int]], steps: int = 150, rate: float = 2.0) -> ToxicityModel:
        """Learn from pairs of text and label by gradient descent with momentum; both classes weigh the same.

        With labels of one class only, every text gets that class; without
        any, none is toxic.
        """
        labels = np.array([label for _, label in rows], float)
        if len(set(labels.tolist())) < 2:
            return ToxicityModel(np.zeros(BUCKETS), 5.0 if labels.any() else -5.0)
        parts = []
        for first, last in text_slices([text for text, _ in rows]):
            owners, buckets = distinct_ngrams([text for text, _ in rows[first:last]])
            parts.append((owners + first, buckets))
        owners, buckets = map(np.concatenate, zip(*parts))
        n_toxic, n_other = labels.sum(), (1 - labels).sum()
        toxic = np.bincount(buckets, labels[owners], BUCKETS)
        texts = np.bincount(buckets, minlength=BUCKETS)
        ratio = np.log((toxic + 1) / (n_toxic + 2)) - np.log((texts - toxic + 1) / (n_other + 2))
        ratio[(texts < LEAST_TEXTS) | (np.abs(ratio) < LEAST_RATIO)] = 0
        kept = ratio[buckets] != 0
        owners, buckets = owners[kept], buckets[kept]
        scale = np.sqrt(max(len(buckets) / len(rows), 1))
        values = ratio[buckets] / scale
        share = np.where(labels > 0, 0.5 / n_toxic, 0.5 / n_other)
        weights, speed, bias, bias_speed = np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0, 0.0
        for _ in range(steps):
            odds = np.bincount(owners, values * weights[buckets], len(rows)) + bias
            error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels) * share
            speed = 0.9 * speed - rate * np.bincount(buckets, values * error[owners], BUCKETS)
            bias_speed = 0.9 * bias_speed - rate * error.sum()
            weights, bias = weights + speed, bias + bias_speed
        return ToxicityModel(weights * ratio / scale, float(bias))

    def scores(self, texts: list[str]) -> np.ndarray:
        """Each text's probability of being toxic."""
        owners, buckets = distinct_ngrams(texts, self.weights != 0)
        odds = self.bias + np.bincount(owners, self.weights[buckets], len(texts))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_on_sample(documents: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS,
                  sample_chars: int = SAMPLE_CHARS) -> ToxicityModel:
    """Fit on up to ``sample_texts`` labelled texts of each class, chosen by a hash of their ids.

    Texts longer than ``sample_chars`` characters are not learned from. A
    document labelled both ways counts once in each class.
    """
    known = documents.where("doc_id is not null and text is not null").where(F.length("text") <= sample_chars)
    place = F.xxhash64(F.lit("sample"), "doc_id")
    labelled = materialize(labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").alias("label"))
                           .join(known.select("doc_id"), "doc_id").distinct())
    chosen = labelled.where("label = 1").orderBy(place).limit(sample_texts).union(
        labelled.where("label = 0").orderBy(place).limit(sample_texts))
    rows = join_small(known.select("doc_id", "text"), chosen, "doc_id").dropDuplicates(["doc_id", "label"])
    return ToxicityModel.fit([(r.text, r.label) for r in rows.orderBy("doc_id", "label").collect()])


def score_toxicity(documents: DataFrame, model: ToxicityModel, into: str = "toxicity") -> DataFrame:
    """Add every whole text's probability of being toxic; a null text counts as an empty one."""
    documents = documents.drop(into)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch, "text")
            for first, last in text_slices(texts):
                yield append_column(batch.slice(first, last - first), into,
                                    pa.array(shared.value.scores(texts[first:last]), pa.float64()))

    return documents.mapInArrow(run, T.StructType([*documents.schema, T.StructField(into, T.DoubleType())]))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a fifth of the documents held out from training.

    A document is held out if the checksum of its id is a multiple of 5.
    """
    model = fit_on_sample(documents.where(~_held_out()), labels)
    scored = score_toxicity(documents.select("doc_id", _held_out().alias("held_out"), "text"), model, "score")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
