"""Toxicity scores on held-out documents and on odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from listinglake.llm.toxicity import BUCKETS, ToxicityModel, distinct_ngrams, toxicity_report

SCHEMA = "doc_id long, text string, score string"


def made_up_text(draw, toxic):
    """A text of random syllables; toxic ones have some made-up rude words with random endings."""
    words = ["".join(draw.choice(["ba", "lo", "mi", "ter", "sun"]) for _ in range(3)) for _ in range(draw.choice([20, 300]))]
    if toxic:
        for _ in range(4):
            words[draw.randrange(len(words))] = "Grumpf" + draw.choice(["", "y", "ling"])
    return " ".join(words)


def test_separates_held_out_documents(spark):
    draw = random.Random(3)
    rows = [(k, made_up_text(draw, k % 4 == 0), "x") for k in range(600)]
    documents = spark.createDataFrame(rows + [(600, None, ""), (601, "", ""), (None, rows[0][1], ""), rows[0]], SCHEMA)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(600)] + [(9000, 1), (None, 1), (1, None)],
                                   "doc_id long, toxic int")
    found = toxicity_report(documents, labels).collect()
    assert len(found) == 604
    held_out = [r for r in found if r.held_out and r.doc_id < 600]
    assert len(held_out) > 80 and all(r.predicted == (r.doc_id % 4 == 0) for r in held_out)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    assert all(r.predicted == 0 for r in found if r.doc_id in (600, 601))
    assert next(r for r in found if r.doc_id is None).predicted == 1


def test_held_out_labels_teach_nothing(spark):
    draw = random.Random(4)
    documents = spark.createDataFrame([(k, made_up_text(draw, k % 2), "") for k in range(100)], SCHEMA)
    labels = spark.range(100).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    turned = labels.withColumn("toxic", F.when(held_out, 1 - F.col("toxic")).otherwise(F.col("toxic")))
    assert (sorted(map(tuple, toxicity_report(documents, labels).collect()))
            == sorted(map(tuple, toxicity_report(documents, turned).collect())))


def test_without_labels_or_rows(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in toxicity_report(spark.createDataFrame([(1, "a", "")], SCHEMA), none).collect()] == [0]
    assert toxicity_report(spark.createDataFrame([], SCHEMA), none).count() == 0


def test_ngrams_stay_within_their_text():
    owners, buckets = distinct_ngrams(["abcd", "", "ab", "ABCDabcd"])
    alone = distinct_ngrams(["abcd"])[1]
    assert np.bincount(owners, minlength=4).tolist()[:3] == [3, 0, 0]
    assert set(alone) <= set(buckets[owners == 3]) and buckets.max() < BUCKETS


def test_distinct_ngrams_count_once():
    model = ToxicityModel.fit([("rude rude word", 1), ("kind word", 0)] * 10)
    twice, often = model.scores(["some rude rude thing", "some " + "rude " * 50 + "thing"])
    assert twice == often
