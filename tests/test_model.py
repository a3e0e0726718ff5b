"""The price model: quality, importances, split and metric formulas."""

import math

import pytest
from pyspark.sql import functions as F
from listinglake.plans import jobs, table_queries as tq


@pytest.fixture(scope="module")
def run(spark, sf001):
    return jobs.fit_and_score(tq.features(spark, sf001))


def test_forest_beats_the_mean_and_stays_in_range(run):
    metrics = run.metrics.first()
    assert metrics.test_r2 > 0
    train = run.scored.where(F.col("split") == "train").agg(F.min("actual_price"), F.max("actual_price")).first()
    out = run.scored.where((F.col("predicted_price") < train[0]) | (F.col("predicted_price") > train[1])).count()
    assert out == 0


def test_training_skipped_below_min_rows(spark, sf001):
    feats = tq.features(spark, sf001).where(F.col("price") > 0).where(F.col("area") > 0).limit(99)
    assert jobs.fit_and_score(feats).model is None
    small = tq.features(spark, sf001).where(F.col("price") > 0).where(F.col("area") > 0).orderBy("id").limit(100)
    trained = jobs.fit_and_score(small, num_trees=5, max_depth=4)
    assert trained.model is not None and trained.metrics.first().train_samples + trained.metrics.first().test_samples == 100
