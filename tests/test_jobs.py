"""Reruns, upserts, version replacement and the landing stream."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from listinglake.plans import jobs, table_queries as tq
from listinglake.schemas import PREDICTIONS
from listinglake.sources.tables import LayerStore

T0 = dt.datetime(2024, 1, 1)


def fresh_store(spark, tables_dir=None, *names):
    if tables_dir:
        return tq.store_over(spark, tables_dir, *names)
    return LayerStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))


def prediction(id_, version, price):
    # A stored prediction made up for the test.
    return (id_, price, price, 0.0, 0.0, version, "RandomForestRegressor", "[]", T0)


def test_replace_version_touches_one_version_only(spark):
    store = fresh_store(spark)
    store.rewrite("price_predictions", spark.createDataFrame(
        [prediction("a", "v1", 1.0), prediction("b", "v1", 2.0), prediction("a", "v2", 3.0)], PREDICTIONS))
    new = spark.createDataFrame([prediction("c", "v1", 9.0)], PREDICTIONS)
    store.replace_where("price_predictions", new, "model_version", "v1")
    store.replace_where("price_predictions", new, "model_version", "v1")
    rows = sorted((r.id, r.model_version) for r in store.read("price_predictions").collect())
    assert rows == [("a", "v2"), ("c", "v1")]
    store.replace_where("price_predictions", new.limit(0), "model_version", "v1")
    assert store.read("price_predictions").count() == 2


def test_append_keeps_duplicates(spark, sf001):
    store = fresh_store(spark, sf001, "silver")
    before = store.read("silver").count()
    store.append("silver", tq.silver(spark, sf001))
    store.append("silver", tq.silver(spark, sf001).limit(0))
    assert store.read("silver").count() == 2 * before


def test_read_missing_layer_table_is_empty(spark):
    store = fresh_store(spark)
    silver = store.read("silver")
    assert silver.count() == 0 and silver.columns[0] == "id"


def test_refresh_silver_twice_adds_nothing_and_keeps_one_row_per_new_id(spark, sf001):
    store = fresh_store(spark, sf001, "bronze", "silver")
    old = store.read("silver").count()
    jobs.refresh_silver(store)
    after = store.read("silver")
    new_ids = after.count() - old
    assert new_ids == tq.pending_rows(spark, sf001).select(F.coalesce("id", F.lit("unknown"))).distinct().count()
    report = jobs.refresh_silver(store)
    assert report.counts["pending"] == 0 and store.read("silver").count() == old + new_ids


def test_refresh_silver_in_two_halves_equals_one_load(spark, sf001):
    bronze = tq.bronze(spark, sf001)
    whole = fresh_store(spark)
    whole.rewrite("bronze", bronze)
    jobs.refresh_silver(whole, run_ts=T0)
    halves = fresh_store(spark)
    halves.rewrite("bronze", bronze.where(F.col("kafka_offset") % 3 != 0))
    jobs.refresh_silver(halves, run_ts=T0)
    halves.append("bronze", bronze.where(F.col("kafka_offset") % 3 == 0))
    jobs.refresh_silver(halves, run_ts=T0)
    assert whole.read("silver").count() == halves.read("silver").count()
    assert whole.read("silver").select("id").distinct().count() == halves.read("silver").count()


def test_refresh_gold_rerun_changes_only_timestamps(spark, sf001):
    store = fresh_store(spark, sf001, "silver", "features", "market_analytics", "price_trends")
    jobs.refresh_gold(store, run_ts=dt.datetime(2025, 1, 1))
    first = store.read("features").drop("processed_at").collect()
    jobs.refresh_gold(store, run_ts=dt.datetime(2025, 2, 1))
    second = store.read("features").drop("processed_at").collect()
    assert sorted(first) == sorted(second)
    stored = tq.features(spark, sf001)
    kept = store.read("features").join(stored.select("id"), "id", "left_semi").count()
    assert kept == stored.count()


def test_detect_alerts_twice_adds_nothing(spark, sf001):
    store = fresh_store(spark, sf001, "features", "anomaly_alerts")
    jobs.detect_alerts(store)
    once = store.read("anomaly_alerts").count()
    jobs.detect_alerts(store)
    assert store.read("anomaly_alerts").count() == once > tq.alerts(spark, sf001).count()


def test_publish_then_read_back(spark, sf001):
    records = tq.publish_messages(spark, sf001)
    docs = tq.table(spark, sf001, "listing_docs")
    assert records.count() == docs.count()
    gaps = (records.groupBy("partition").agg(F.max("offset").alias("hi"), F.count(F.lit(1)).alias("n"))
            .where(F.col("hi") + 1 != F.col("n")).count())
    assert gaps == 0


def test_ingest_skips_landed_ids_and_caps(spark, sf001):
    topic_dir = tempfile.mkdtemp(prefix="topic-", dir="/tmp")
    docs = tq.table(spark, sf001, "listing_docs")
    published, report = jobs.ingest(docs, tq.bronze(spark, sf001), topic_dir, cap=100)
    ids = [r.doc_id for r in published.collect()]
    assert len(ids) == 100 == report.counts["published"]
    landed = {r.id for r in tq.bronze(spark, sf001).select("id").distinct().collect()}
    assert not set(ids) & landed
    skipped_new = tq.skip_ingested(spark, sf001).where(~F.col("doc_id").isin(ids))
    assert skipped_new.where(F.col("doc_id") < max(ids)).count() == 0


def test_versioned_table_over_an_initial_table(spark, sf001):
    store = tq.store_over(spark, sf001, "price_predictions")
    stored = tq.table(spark, sf001, "prediction_log")
    versions = {r[0]: r[1] for r in stored.groupBy("model_version").count().collect()}
    new = spark.createDataFrame([prediction("z", "v0.9.0", 5.0)], PREDICTIONS)
    store.replace_where("price_predictions", new, "model_version", "v0.9.0")
    after = {r[0]: r[1] for r in store.read("price_predictions").groupBy("model_version").count().collect()}
    assert after == {**versions, "v0.9.0": 1}
    store.rewrite("price_predictions", new)
    assert [(r.id, r.model_version) for r in store.read("price_predictions").collect()] == [("z", "v0.9.0")]
    store.append("price_predictions", spark.createDataFrame([prediction("y", "v2", 1.0)], PREDICTIONS))
    assert sorted(r.id for r in store.read("price_predictions").collect()) == ["y", "z"]
