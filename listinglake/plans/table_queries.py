"""Every query of the library, run over a folder of stored tables.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
tables as ``<name>.parquet`` (``listing_docs``, ``listing_topic``,
``bronze_listings``, ``silver_listings``, ``gold_features``, ``gold_market``,
``gold_trends``, ``alert_log``, ``prediction_log``, ``model_registry``,
``province_names``), and
returns a DataFrame over the whole tables. Queries that run a writing job
work in a fresh layer store under the session's checkpoint folder; that
store reads the given tables in place and never changes them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listinglake.operators import (
    anomalies, cities, clean, comparables, market, market_state, model, prediction_times, price_index, reports,
    same_property, versions)
from listinglake.operators import time_on_market as market_time
from listinglake.operators import price_intervals as intervals
from listinglake.operators import trend_breaks as breaks
from listinglake.operators import validation
from listinglake.plans import jobs
from listinglake.schemas import (ALERTS, BRONZE, DOCUMENTS, FEATURES, MARKET, PREDICTIONS, PROVINCE_NAMES, REGISTRY,
                                 SILVER, TIMED_TOPIC, TOPIC, TRENDS)
from listinglake.session import new_work_folder
from listinglake.sources import documents, topic
from listinglake.sources.tables import LayerStore, is_folder, read_parquet
from listinglake.streaming.bronze_landing import drain_to_bronze
from listinglake.streaming.listing_feed import follow_feed, read_feed
from listinglake.streaming.listing_supply import daily_supply, follow_supply

LOG = logging.getLogger(__name__)

TABLES = {
    "listing_docs": DOCUMENTS, "bronze_listings": BRONZE, "silver_listings": SILVER,
    "gold_features": FEATURES, "gold_market": MARKET, "gold_trends": TRENDS, "alert_log": ALERTS,
    "prediction_log": PREDICTIONS, "model_registry": REGISTRY, "province_names": PROVINCE_NAMES,
}
# Store table name -> stored table it starts from.
STORE_TABLES = {
    "bronze": "bronze_listings", "silver": "silver_listings", "features": "gold_features",
    "market_analytics": "gold_market", "price_trends": "gold_trends", "anomaly_alerts": "alert_log",
    "price_predictions": "prediction_log", "model_registry": "model_registry",
}
TOPIC_TABLE = "listing_topic"
POSTED_DATE_KEY = "Ngày đăng"
# A stored topic is read file by file in any order, so a message can be as late as the topic is old.
STORED_TOPIC_DELAY = "36500 days"
FEATURE_OUTPUT = [c for c in FEATURES.fieldNames() if c != "processed_at"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(tables_dir, name), TABLES[name])


def store_over(spark: SparkSession, tables_dir: str, *names: str) -> LayerStore:
    """A fresh layer store whose tables start as the given stored tables."""
    initial = {name: table_path(tables_dir, STORE_TABLES[name]) for name in names}
    return LayerStore(spark, new_work_folder(spark, "layer-store"), initial=initial)


def topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic.read_topic(spark, table_path(tables_dir, TOPIC_TABLE))


def topic_stream(spark: SparkSession, tables_dir: str, schema: StructType = TOPIC) -> DataFrame:
    """The stored topic as a stream, be it a folder of part files or a single file.

    A stream reads folders only, so a single file is picked by name from its parent.
    """
    path = table_path(tables_dir, TOPIC_TABLE)
    if is_folder(spark, path):
        return topic.read_topic_stream(spark, path, schema=schema)
    return topic.read_topic_stream(spark, tables_dir, file_glob=f"{TOPIC_TABLE}.parquet", schema=schema)


def bronze(spark, d):
    return table(spark, d, "bronze_listings")


def silver(spark, d):
    return table(spark, d, "silver_listings")


def features(spark, d):
    return table(spark, d, "gold_features")


def alerts(spark, d):
    return table(spark, d, "alert_log")


def gated(spark, d):
    return clean.quality_gate(silver(spark, d))


# Bronze and ingestion reports.

def ingested_ids(spark, d):
    return reports.ingested_ids(bronze(spark, d))


def bronze_stats(spark, d):
    return reports.bronze_stats(bronze(spark, d))


def pending_rows(spark, d):
    return clean.pending_rows(bronze(spark, d), silver(spark, d))


def pending_count(spark, d):
    return reports.pending_count(bronze(spark, d), silver(spark, d))


def skip_ingested(spark, d):
    docs = table(spark, d, "listing_docs").select("doc_id", "doc")
    new = documents.skip_ingested(docs, bronze(spark, d))
    LOG.info("documents skipped as already ingested: %d", documents.skipped_count(docs, new))
    return new


def cap_records(spark, d):
    return documents.cap_records(skip_ingested(spark, d))


def read_documents(spark, d):
    return documents.read_documents(spark, table_path(d, "listing_docs"))


def encode_messages(spark, d):
    return documents.encode_messages(table(spark, d, "listing_docs"))


def publish_messages(spark, d):
    topic_dir = new_work_folder(spark, "topic")
    topic.publish_messages(encode_messages(spark, d), topic_dir)
    return topic.read_topic_records(spark, topic_dir)


def ingest_new_documents(spark, d):
    topic_dir = new_work_folder(spark, "topic")
    published, _ = jobs.ingest(table(spark, d, "listing_docs"), bronze(spark, d), topic_dir)
    return published


def read_topic(spark, d):
    return topic_messages(spark, d)


def decode_messages(spark, d):
    return topic.decode_messages(topic_messages(spark, d))


def quarantine_bad_messages(spark, d):
    return topic.quarantine_messages(topic_messages(spark, d))


def quarantine_summary(spark, d):
    return reports.quarantine_summary(topic.quarantine_messages(topic_messages(spark, d)))


def listing_price_changes(spark, d):
    return reports.listing_price_changes(bronze(spark, d))


def conform_bronze_rows(spark, d):
    return topic.conform_bronze(topic.decode_messages(topic_messages(spark, d)))


def land_topic_to_bronze(spark, d):
    store = store_over(spark, d, "bronze")
    _, stats = jobs.load_bronze(store, topic_stream(spark, d))
    LOG.info("bronze after landing: %s", stats.first().asDict())
    return store.read("bronze")


def replay_topic_to_bronze(spark, d):
    store = store_over(spark, d, "bronze")
    drain_to_bronze(store, topic_stream(spark, d))
    drain_to_bronze(store, topic_stream(spark, d), replay=True)
    return store.read("bronze")


# Layer table access.

def read_layer_table(spark, d):
    return silver(spark, d)


def append_rows(spark, d):
    store = store_over(spark, d, "silver")
    store.append("silver", silver(spark, d))
    return store.read("silver")


# Cleaning.

def extract_fields(spark, d):
    return clean.extract_fields(bronze(spark, d))


def property_type(spark, d):
    return clean.property_types(bronze(spark, d))


def parse_price(spark, d):
    return clean.prices(bronze(spark, d))


def parse_area(spark, d):
    return clean.areas(bronze(spark, d))


def parse_rooms(spark, d):
    return clean.room_counts(bronze(spark, d))


def clean_text_fields(spark, d):
    return clean.text_fields(bronze(spark, d))


def parse_coordinates(spark, d):
    return clean.coordinates(bronze(spark, d))


def quality_score(spark, d):
    return clean.quality_scores(bronze(spark, d))


def parse_posted_date(spark, d):
    return clean.posted_dates(bronze(spark, d), POSTED_DATE_KEY)


def clean_listings(spark, d):
    return clean.clean_listings(bronze(spark, d))


def quality_gate(spark, d):
    return gated(spark, d)


def refresh_silver(spark, d):
    store = store_over(spark, d, "bronze", "silver")
    jobs.refresh_silver(store)
    return store.read("silver")


def silver_stats(spark, d):
    return reports.silver_stats(silver(spark, d))


def quality_distribution(spark, d):
    return reports.quality_distribution(silver(spark, d))


# Gold layer.

def price_quartiles(spark, d):
    return market.price_quartiles(gated(spark, d))


def approx_price_quartiles(spark, d):
    return market.price_quartiles(gated(spark, d), exact=False)


def attach_quartiles(spark, d):
    return market.attach_quartiles(gated(spark, d))


def best_per_id(spark, d):
    return market.best_per_id(gated(spark, d))


def derived_measures(spark, d):
    return market.derived_measures(silver(spark, d)).select(
        "id", "price", "area", "bedrooms", "bathrooms", "price_per_sqm", "rooms_total")


def price_category(spark, d):
    return market.categorize_prices(gated(spark, d))


def area_category(spark, d):
    return market.categorize_areas(silver(spark, d))


def listing_features(spark, d):
    return market.listing_features(silver(spark, d)).select(*FEATURE_OUTPUT)


def market_analytics(spark, d):
    return market.market_analytics(gated(spark, d))


def approx_market_medians(spark, d):
    return market.approx_market_medians(gated(spark, d))


def incremental_market_summary(spark, d):
    """The market summary after silver came in two loads, each read once."""
    store = store_over(spark, d)
    early = F.coalesce(F.col("processed_at") < F.lit("2025-01-01").cast("timestamp_ntz"), F.lit(False))
    market_state.add_load(store, gated(spark, d).where(early), "before 2025")
    market_state.add_load(store, gated(spark, d).where(~early), "since 2025")
    return market_state.stored_summary(store)


def price_trends(spark, d):
    return market.price_trends(gated(spark, d))


def district_price_ranking(spark, d):
    return reports.district_price_ranking(gated(spark, d))


def merge_market_analytics(spark, d):
    store = store_over(spark, d, "silver", "market_analytics")
    run_ts = jobs.now_utc()
    store.rewrite("market_analytics", jobs.merged_market(store, clean.quality_gate(store.read("silver")), run_ts))
    return store.read("market_analytics")


def merge_price_trends(spark, d):
    store = store_over(spark, d, "silver", "price_trends")
    run_ts = jobs.now_utc()
    store.rewrite("price_trends", jobs.merged_trends(store, clean.quality_gate(store.read("silver")), run_ts))
    return store.read("price_trends")


def refresh_gold(spark, d):
    store = store_over(spark, d, "silver", "features", "market_analytics", "price_trends")
    jobs.refresh_gold(store)
    return store.read("features")


def gold_stats(spark, d):
    return reports.gold_stats(features(spark, d))


def category_distribution(spark, d):
    return reports.category_distribution(features(spark, d))


def v_property_listings(spark, d):
    return reports.v_property_listings(features(spark, d))


def v_market_summary(spark, d):
    return reports.v_market_summary(table(spark, d, "gold_market"))


def v_price_trends(spark, d):
    return reports.v_price_trends(table(spark, d, "gold_trends"))


def v_active_anomalies(spark, d):
    return reports.v_active_anomalies(alerts(spark, d))


# Outlier alerts.

def city_price_baseline(spark, d):
    return anomalies.city_price_baseline(features(spark, d)).select(
        "city", "listing_count", "avg_price", "std_price")


def attach_city_baseline(spark, d):
    feats = features(spark, d)
    baseline = anomalies.city_price_baseline(feats).select("city", "avg_price", "std_price")
    return anomalies.attach_baseline(feats.select("id", "city", "price"), baseline).select(
        "id", "city", "price", "avg_price", "std_price")


def suppress_known_alerts(spark, d):
    return anomalies.unalerted_pairs(features(spark, d), alerts(spark, d))


def price_anomalies(spark, d):
    return anomalies.price_anomalies(features(spark, d), alerts(spark, d))


def price_per_sqm_anomalies(spark, d):
    return anomalies.price_per_sqm_anomalies(features(spark, d), alerts(spark, d))


def detect_all_anomalies(spark, d):
    store = store_over(spark, d, "features", "anomaly_alerts")
    jobs.detect_alerts(store)
    return store.read("anomaly_alerts")


def alert_resolution_stats(spark, d):
    return reports.alert_resolution_stats(alerts(spark, d))


def withdrawn_listings(spark, d):
    return reports.withdrawn_listings(features(spark, d), silver(spark, d))


def model_version_errors(spark, d):
    return reports.model_version_errors(table(spark, d, "prediction_log"))


def anomaly_summary(spark, d):
    return reports.anomaly_summary(alerts(spark, d))


# Price model.

def training_set(spark, d):
    return model.training_set(features(spark, d))


def training_stats(spark, d):
    return reports.training_stats(features(spark, d))


def encode_labels(spark, d):
    return model.encode_labels(training_set(spark, d))


def feature_matrix(spark, d):
    return model.feature_matrix(training_set(spark, d))


def split_train_test(spark, d):
    return model.split_train_test(training_set(spark, d)).select("id", "split")


def _fitted(spark, d) -> jobs.ModelRun:
    return jobs.fit_and_score(features(spark, d))


def _empty(spark, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def predict_prices(spark, d):
    run = _fitted(spark, d)
    if run.model is None:
        return _empty(spark, "id string, split string, actual_price double, predicted_price double")
    return run.scored


def regression_metrics(spark, d):
    run = _fitted(spark, d)
    if run.model is None:
        return _empty(spark, "train_r2 double, test_r2 double, test_mae double, test_rmse double, "
                             "train_samples bigint, test_samples bigint")
    return run.metrics


def prediction_errors(spark, d):
    store = store_over(spark, d, "features", "price_predictions")
    run = _fitted(spark, d)
    if run.model is not None:
        store.replace_where("price_predictions", model.prediction_errors(run.scored), "model_version",
                            model.MODEL_VERSION)
    return store.read("price_predictions").where(F.col("model_version") == model.MODEL_VERSION)


def feature_importance(spark, d):
    store = LayerStore(spark, new_work_folder(spark, "layer-store"))
    run = _fitted(spark, d)
    if run.model is not None:
        store.replace_where("feature_importance", model.feature_importance(run.model), "model_version",
                            model.MODEL_VERSION)
    return store.read("feature_importance").where(F.col("model_version") == model.MODEL_VERSION)


def top_features(spark, d):
    return model.top_features(feature_importance(spark, d))


def register_model(spark, d):
    store = store_over(spark, d, "model_registry")
    run = _fitted(spark, d)
    if run.model is not None:
        metrics = spark.createDataFrame(run.metrics.collect(), run.metrics.schema)
        store.rewrite("model_registry", model.register_model(store.read("model_registry"), metrics))
    return store.read("model_registry")


def score_listings(spark, d):
    store = store_over(spark, d, "features", "anomaly_alerts", "price_predictions", "model_registry")
    run = jobs.score_listings(store)
    if run.model is None:
        return _empty(spark, "train_r2 double, test_r2 double, test_mae double, test_rmse double, "
                             "train_samples bigint, test_samples bigint")
    return run.metrics


# Changes over time, and listings compared.

def refresh_all(spark, d):
    """The monthly trends left by a whole run over the source documents, from empty tables."""
    store = LayerStore(spark, new_work_folder(spark, "layer-store"))
    report = jobs.refresh_all(spark, store, table(spark, d, "listing_docs"), new_work_folder(spark, "topic"),
                              posted_date_key=POSTED_DATE_KEY, cap=None, timeout=86_400.0)
    for layer, statistics in report.items():
        LOG.info("%s: %s", layer, statistics)
    return store.read("price_trends")


def apply_listing_edits(spark, d):
    store = store_over(spark, d, "bronze", "silver")
    jobs.apply_edits(store, posted_date_key=POSTED_DATE_KEY)
    return store.read("silver")


def listing_edit_history(spark, d):
    return versions.edit_history(bronze(spark, d))


def trace_listings(spark, d):
    return reports.trace_listings(table(spark, d, "listing_docs"), decode_messages(spark, d), bronze(spark, d),
                                  silver(spark, d), features(spark, d))


def new_listing_supply(spark, d):
    folder = new_work_folder(spark, "listing-supply")
    follow_supply(topic_stream(spark, d, TIMED_TOPIC), folder)
    return daily_supply(spark, folder)


def city_alias_report(spark, d):
    return cities.city_aliases(bronze(spark, d), table(spark, d, "province_names"))


def comparable_prices(spark, d):
    return comparables.comparable_prices(features(spark, d))


def prediction_drift_by_city(spark, d):
    return reports.prediction_drift_by_city(table(spark, d, "prediction_log"), features(spark, d), "v0.9.0", "v1.0.0")


def repeat_posting_price_index(spark, d):
    return price_index.repeat_price_index(bronze(spark, d))


def same_property_groups(spark, d):
    return same_property.same_property_groups(features(spark, d))


def live_listing_feed(spark, d):
    folder = new_work_folder(spark, "listing-feed")
    follow_feed(topic_stream(spark, d, TIMED_TOPIC), folder, STORED_TOPIC_DELAY)
    return read_feed(spark, folder)


def listing_at_prediction_time(spark, d):
    return prediction_times.listing_at_prediction_time(table(spark, d, "prediction_log"), bronze(spark, d))


def time_on_market(spark, d):
    return market_time.time_on_market(bronze(spark, d), POSTED_DATE_KEY)


def trend_breaks(spark, d):
    return breaks.trend_breaks(price_trends(spark, d))


def resolve_outdated_alerts(spark, d):
    store = store_over(spark, d, "features", "anomaly_alerts")
    report = jobs.resolve_alerts(store)
    LOG.info("open alerts checked and resolved: %s", report.counts)
    return store.read("anomaly_alerts")


def validate_layers(spark, d):
    return validation.validate_layers({name: table(spark, d, name) for name in STORE_TABLES.values()})


def price_intervals(spark, d):
    found = intervals.price_intervals(features(spark, d), silver(spark, d))
    return found if found is not None else _empty(spark, intervals.INTERVALS)
