"""Jobs that must not lose or change data: JSON text, landing limits, versions, metrics and gates."""

import datetime as dt
import json
import time

import pytest
from pyspark.sql import functions as F
from listinglake.plans import jobs
from listinglake.schemas import BRONZE, PREDICTIONS, SILVER
from listinglake.sources.tables import LayerStore

NOW = dt.datetime(2025, 1, 2)


def messages(spark, values):
    rows = [(0, i, v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset long, value binary")


def test_rows_without_a_version_stay(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    rows = spark.createDataFrame([("a", 1.0, None), ("b", 2.0, "v1")], "id string, predicted_price double, model_version string")
    full = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in PREDICTIONS])
    store.append("price_predictions", full)
    store.append("price_predictions", full)
    assert store.read("price_predictions").count() == 4
    store.replace_where("price_predictions", full.where("id = 'b'"), "model_version", "v1")
    store.rewrite("price_predictions", store.read("price_predictions"))
    assert sorted(r.id for r in store.read("price_predictions").collect()) == ["a", "a", "b"]


def test_an_empty_version_is_not_a_missing_one(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    rows = spark.createDataFrame([("a", None), ("b", "v1"), ("c", ""), ("d", "none"), ("e", "../x=1")],
                                 "id string, model_version string")
    full = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in PREDICTIONS])
    store.rewrite("price_predictions", full)
    store.replace_where("price_predictions", full.where("id = 'b'").withColumn("id", F.lit("new")), "model_version", "v1")
    kept = {(r.id, r.model_version) for r in store.read("price_predictions").collect()}
    assert kept == {("a", None), ("new", "v1"), ("c", ""), ("d", "none"), ("e", "../x=1")}


def test_nothing_is_published_under_a_cap_of_zero(spark, tmp_path):
    docs = spark.createDataFrame([("a", "{}"), ("b", "{}")], "doc_id string, doc string")
    _, report = jobs.ingest(docs, spark.createDataFrame([], BRONZE), str(tmp_path / "t"), cap=0)
    assert report.counts == {"read": 2, "skipped": 0, "published": 0}


def test_features_and_market_share_one_quality_gate(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    rows = spark.createDataFrame([("a", 1e9, 50.0, 0.4), ("b", 2e9, 60.0, 0.8), ("c", 2e9, 60.0, 0.2)],
                                 "id string, price double, area double, data_quality_score double")
    store.append("silver", rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                                         for f in SILVER]))
    jobs.refresh_gold(store, NOW, min_score=0.4)
    assert store.read("features").count() == 2
    assert store.read("market_analytics").agg(F.sum("total_listings")).first()[0] == 2
