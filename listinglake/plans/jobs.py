"""Table-to-table jobs: ingest, land, clean, aggregate, model and screen.

Each job reads its inputs from a :class:`LayerStore`, writes its outputs
back to it and returns a small report (counts and one-row statistics).
Every write of one run shares one run timestamp. Rerunning a job on
unchanged input changes only audit timestamps.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from listinglake.functions.labels import now_utc
from listinglake.operators import anomalies, market, model, reports
from listinglake.operators.clean import clean_listings, pending_rows, quality_gate
from listinglake.operators.joins import materialize
from listinglake.operators.merge import upsert
from listinglake.operators.versions import latest_landings
from listinglake.schemas import FEATURES, MARKET, SILVER_COLUMNS, TRENDS
from listinglake.sources.documents import cap_records, encode_messages, skip_ingested
from listinglake.sources.tables import LayerStore
from listinglake.sources.topic import publish_messages
from listinglake.streaming.bronze_landing import LandingReport, drain_to_bronze

FEATURE_MEASURES = [c for c in FEATURES.fieldNames() if c not in ("id", "processed_at")]
GOLD_SOURCES = [*market.FEATURE_SOURCES, "property_type", "posted_date", "processed_at", "data_quality_score"]
MARKET_MEASURES = [c for c in MARKET.fieldNames() if c not in market.MARKET_KEYS + ["updated_at"]]
TREND_KEYS = ["city", "year_month"]
TREND_MEASURES = ["avg_price", "avg_price_per_sqm", "listing_count"]


@dataclass
class JobReport:
    counts: dict = field(default_factory=dict)
    tables: dict = field(default_factory=dict)


def ingest(docs: DataFrame, bronze: DataFrame, topic_path: str | None, cap: int | None = 10000,
           skip: bool = True, partitions: int = 4, format: str = "parquet",
           options: dict | None = None) -> tuple[DataFrame, JobReport]:
    """Publish documents not yet landed in bronze, at most ``cap`` per run.

    Returns the published messages (``doc_id, value``) and read, skipped
    and published counts.
    """
    # Counted while the documents are chosen, so they are read and compared with bronze once.
    read, fresh = Observation(), Observation()
    new = skip_ingested(docs.observe(read, F.count(F.lit(1)).alias("rows")), bronze, skip)
    new = new.observe(fresh, F.count(F.lit(1)).alias("rows"))
    # Stored once, so that what is returned is what was published.
    chosen = materialize(encode_messages(cap_records(new, cap)))
    publish_messages(chosen, topic_path, partitions=partitions, format=format, options=options)
    # Spark leaves the counting out of plans that it knows to return nothing.
    seen = cap != 0 and not docs.isEmpty()
    total, kept = (read.get["rows"], fresh.get["rows"]) if seen else (docs.count(), new.count())
    return chosen, JobReport(counts={"read": total, "skipped": total - kept, "published": chosen.count()})


def load_bronze(store: LayerStore, stream: DataFrame, replay: bool = False, timeout: float = 60.0,
                run_ts: _dt.datetime | None = None, **kwargs) -> tuple[LandingReport, DataFrame]:
    """Drain the topic stream into bronze; returns the landing report and bronze statistics."""
    report = drain_to_bronze(store, stream, replay=replay, timeout=timeout, run_ts=run_ts, **kwargs)
    return report, reports.bronze_stats(store.read("bronze"))


def choose_new_rows(cleaned: DataFrame) -> DataFrame:
    """One row per id: best score, then lowest topic partition, then lowest offset.

    ``min_by`` combines map-side, so a heavily re-posted id is reduced in
    every task before the shuffle.
    """
    order = F.struct((-F.col("data_quality_score")).alias("s"), F.col("kafka_partition"), F.col("kafka_offset"))
    best = cleaned.groupBy("id").agg(F.min_by(F.struct(*SILVER_COLUMNS), order).alias("_row"))
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in SILVER_COLUMNS])


def refresh_silver(store: LayerStore, run_ts: _dt.datetime | None = None,
                   posted_date_key: str | None = None) -> JobReport:
    """Clean the bronze rows of ids not yet in silver, one row per new id, and append them."""
    run_ts = run_ts or now_utc()
    pending = pending_rows(store.read("bronze"), store.read("silver"))
    if pending.isEmpty():
        return JobReport(counts={"pending": 0})
    # Counted while they are cleaned, so the backlog is read once and never cached.
    seen = Observation()
    pending = pending.observe(seen, F.count(F.lit(1)).alias("pending"))
    cleaned = clean_listings(pending, run_ts, posted_date_key, keep_position=True)
    store.append("silver", choose_new_rows(cleaned))
    report = JobReport(counts=dict(seen.get))
    silver = store.read("silver")
    report.tables["silver_stats"] = reports.silver_stats(silver).collect()
    report.tables["quality_distribution"] = reports.quality_distribution(silver).collect()
    return report


def apply_edits(store: LayerStore, run_ts: _dt.datetime | None = None, posted_date_key: str | None = None) -> None:
    """Give every landed listing its latest version in silver, in place of all its earlier rows.

    Silver rows of ids that are not in bronze, NULL ids included, stay as they are.
    """
    latest = latest_landings(store.read("bronze"))
    silver = store.read("silver")
    edited = latest.select(F.col("id").alias("_edited_id"))
    others = silver.join(edited, silver["id"] == edited["_edited_id"], "left_anti")
    store.rewrite("silver", others.union(clean_listings(latest, run_ts or now_utc(), posted_date_key)))


def merged_features(store: LayerStore, gated: DataFrame, run_ts: _dt.datetime, min_score: float = 0.6) -> DataFrame:
    fresh = market.listing_features(gated, min_score, run_ts=run_ts)
    return upsert(store.read("features"), fresh, ["id"], FEATURE_MEASURES, "processed_at", FEATURES, run_ts)


def merged_market(store: LayerStore, gated: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    return upsert(store.read("market_analytics"), market.market_analytics(gated), market.MARKET_KEYS, MARKET_MEASURES,
                  "updated_at", MARKET, run_ts)


def merged_trends(store: LayerStore, gated: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    return upsert(store.read("price_trends"), market.price_trends(gated), TREND_KEYS, TREND_MEASURES,
                  "updated_at", TRENDS, run_ts)


def refresh_gold(store: LayerStore, run_ts: _dt.datetime | None = None, min_score: float = 0.6) -> JobReport:
    """Recompute features, market summaries and trends from silver and upsert all three.

    The gated silver rows feed four computations (quartiles, features,
    market, trends) and are persisted once for them, without the long texts.
    """
    run_ts = run_ts or now_utc()
    gated = quality_gate(store.read("silver"), min_score).select(*GOLD_SOURCES).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.rewrite("features", merged_features(store, gated, run_ts, min_score))
        store.rewrite("market_analytics", merged_market(store, gated, run_ts))
        store.rewrite("price_trends", merged_trends(store, gated, run_ts))
    finally:
        gated.unpersist()
    features = store.read("features")
    return JobReport(tables={"gold_stats": reports.gold_stats(features).collect(),
                             "category_distribution": reports.category_distribution(features).collect()})


@dataclass
class ModelRun:
    metrics: DataFrame | None
    model: object | None
    scored: DataFrame | None
    report: JobReport


def fit_and_score(features: DataFrame, min_rows: int = model.MIN_TRAINING_ROWS, **forest) -> ModelRun:
    """Train on the seeded 80/20 split of the training rows and score both sides.

    Returns no model when fewer than ``min_rows`` training rows exist.
    """
    rows = model.training_set(features)
    total = rows.count()
    if total < min_rows:
        return ModelRun(None, None, None, JobReport(counts={"training_rows": total, "trained": 0}))
    coded = model.code_labels(rows, model.fit_label_codes(rows))
    split = model.split_train_test(coded).persist(StorageLevel.MEMORY_AND_DISK)
    forest.setdefault("partitions", model.training_partitions(total))
    fitted = model.train_price_model(split.where(F.col("split") == "train"), **forest)
    # The forest runs once; metrics and stored predictions both read its results.
    scored = model.predict_prices(fitted, split).persist(StorageLevel.MEMORY_AND_DISK)
    metrics = model.regression_metrics(scored)
    return ModelRun(metrics, fitted, scored, JobReport(counts={"training_rows": total, "trained": 1}))


def score_listings(store: LayerStore, run_ts: _dt.datetime | None = None, version: str = model.MODEL_VERSION,
                   min_rows: int = model.MIN_TRAINING_ROWS, **forest) -> ModelRun:
    """Train the price model, store predictions, importances and registry entry, raise alerts.

    Alerts are raised even when training is skipped.
    """
    run_ts = run_ts or now_utc()
    spark = store.spark
    features = store.read("features")
    run = fit_and_score(features, min_rows, **forest)
    if run.model is not None:
        metrics_row = run.metrics.collect()
        run.metrics = spark.createDataFrame(metrics_row, run.metrics.schema)
        store.replace_where("price_predictions", model.prediction_errors(run.scored, version, run_ts),
                            "model_version", version)
        store.replace_where("feature_importance", model.feature_importance(run.model, version, run_ts),
                            "model_version", version)
        store.rewrite("model_registry", model.register_model(store.read("model_registry"), run.metrics,
                                                             version, run_ts))
    new_alerts = anomalies.all_anomalies(features, store.read("anomaly_alerts"), run_ts=run_ts)
    store.append("anomaly_alerts", new_alerts)
    run.report.tables["anomaly_summary"] = reports.anomaly_summary(store.read("anomaly_alerts")).collect()
    return run


def detect_alerts(store: LayerStore, run_ts: _dt.datetime | None = None) -> JobReport:
    """Append new alerts of both types and report the unresolved ones."""
    features = store.read("features")
    store.append("anomaly_alerts", anomalies.all_anomalies(features, store.read("anomaly_alerts"),
                                                           run_ts=run_ts or now_utc()))
    return JobReport(tables={"anomaly_summary": reports.anomaly_summary(store.read("anomaly_alerts")).collect()})


def resolve_alerts(store: LayerStore, run_ts: _dt.datetime | None = None) -> JobReport:
    """Resolve the open alerts that the present features no longer justify; reports how many were checked and resolved."""
    seen = Observation()
    judged = anomalies.resolve_outdated(store.read("anomaly_alerts"), store.read("features"), run_ts or now_utc())
    store.rewrite("anomaly_alerts", judged.observe(
        seen, F.count_if("_checked").alias("checked"), F.count_if("_outdated").alias("resolved")))
    return JobReport(counts=dict(seen.get))


def refresh_all(spark: SparkSession, store: LayerStore, docs: DataFrame | None = None,
                topic_path: str | None = None, skip_ingestion: bool = False,
                topic_glob: str | None = None, posted_date_key: str | None = None, cap: int | None = 10000,
                timeout: float = 60.0, replay: bool = False, format: str = "parquet",
                write_options: dict | None = None, read_options: dict | None = None, **forest) -> dict:
    """Ingest, land, clean, aggregate and score in order; the transform-only
    form (``skip_ingestion``) runs the last three.

    ``posted_date_key`` names the document key with the posting date, which
    monthly trends need. ``format`` and the options reach the topic's writer
    and reader, for example ``kafka`` with its ``kafka.*`` options.
    """
    from listinglake.sources.topic import read_topic_stream

    run_ts = now_utc()
    out = {}
    if not skip_ingestion:
        _, out["ingest"] = ingest(docs, store.read("bronze"), topic_path, cap=cap, format=format,
                                  options=write_options)
        stream = read_topic_stream(spark, topic_path, format, read_options, topic_glob)
        out["bronze"], stats = load_bronze(store, stream, replay=replay, timeout=timeout, run_ts=run_ts)
        out["bronze_stats"] = stats.collect()
    out["silver"] = refresh_silver(store, run_ts, posted_date_key)
    out["gold"] = refresh_gold(store, run_ts)
    out["model"] = score_listings(store, run_ts, **forest).report
    return out
