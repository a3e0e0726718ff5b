"""Layer statistics, distributions and the four reporting views.

All statistics are single-row or few-row aggregates with map-side partial
aggregation; ordered outputs sort only the handful of aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.functions.labels import PRICE_CATEGORIES, ordinal, quality_bucket
from listinglake.operators.clean import listing_id, pending_rows
from listinglake.operators.percentiles import exact_percentiles

FEATURE_VIEW_COLUMNS = ["id", "price", "price_per_sqm", "area", "bedrooms", "bathrooms", "rooms_total",
                        "city", "district", "latitude", "longitude", "is_high_value", "price_category",
                        "area_category"]


def ingested_ids(bronze: DataFrame) -> DataFrame:
    """Distinct landed ids (a NULL id is one row)."""
    return bronze.select("id").distinct()


def bronze_stats(bronze: DataFrame) -> DataFrame:
    return bronze.agg(F.count(F.lit(1)).alias("total_records"),
                      F.count_distinct("id").alias("unique_ids"),
                      F.min("ingested_at").alias("first_ingestion"),
                      F.max("ingested_at").alias("last_ingestion"))


def pending_count(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    return pending_rows(bronze, silver).agg(F.count(F.lit(1)).alias("pending"))


def silver_stats(silver: DataFrame, min_score: float = 0.6) -> DataFrame:
    return silver.agg(F.count(F.lit(1)).alias("total_records"),
                      F.avg("data_quality_score").alias("avg_quality_score"),
                      F.count_if(F.col("data_quality_score") >= min_score).alias("high_quality_records"),
                      F.count_distinct("city").alias("unique_cities"),
                      F.avg("price").alias("avg_price"),
                      F.avg("area").alias("avg_area"))


def quality_distribution(silver: DataFrame) -> DataFrame:
    """Rows per quality band, ordered by band label descending as text."""
    return (silver.groupBy(quality_bucket(F.col("data_quality_score")).alias("quality_bucket"))
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("quality_bucket").desc()))


def gold_stats(features: DataFrame) -> DataFrame:
    return features.agg(F.count(F.lit(1)).alias("total_features"),
                        F.count_distinct("city").alias("unique_cities"),
                        F.count_if(F.col("is_high_value")).alias("high_value_count"),
                        F.avg("price").alias("avg_price"),
                        F.avg("price_per_sqm").alias("avg_price_per_sqm"))


def category_distribution(features: DataFrame) -> DataFrame:
    """Rows per price band, Budget to Luxury, other labels after them."""
    counts = features.groupBy("price_category").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(ordinal(F.col("price_category"), PRICE_CATEGORIES), F.col("price_category"))


def training_stats(features: DataFrame) -> DataFrame:
    """Summary of rows with known price and area (zero area included)."""
    known = features.where(F.col("price").isNotNull() & F.col("area").isNotNull())
    band_counts = [F.count_if(F.col("price_category") == label).alias(f"{label.lower()}_count")
                   for label in PRICE_CATEGORIES]
    return known.agg(F.count(F.lit(1)).alias("total_records"),
                     F.count_distinct("city").alias("unique_cities"),
                     F.avg("price").alias("avg_price"),
                     F.stddev_samp("price").alias("std_price"),
                     F.avg("area").alias("avg_area"),
                     F.stddev_samp("area").alias("std_area"),
                     F.avg("price_per_sqm").alias("avg_price_per_sqm"),
                     *band_counts)


def anomaly_summary(alerts: DataFrame) -> DataFrame:
    """Unresolved alerts per type and severity: count and mean score."""
    return (alerts.where(F.col("is_resolved") == F.lit(False))
            .groupBy("anomaly_type", "severity")
            .agg(F.count(F.lit(1)).alias("count"), F.avg("anomaly_score").alias("avg_score"))
            .orderBy("anomaly_type", "severity"))


def v_property_listings(features: DataFrame, view_name: str | None = "v_property_listings") -> DataFrame:
    view = features.select(F.col("id").alias("property_id"), *FEATURE_VIEW_COLUMNS[1:])
    return _register(view, view_name)


def v_market_summary(market: DataFrame, view_name: str | None = "v_market_summary") -> DataFrame:
    view = market.select("city", "district", "property_type", "avg_price", "median_price", "min_price",
                         "max_price", "avg_price_per_sqm", "total_listings", "avg_area", "avg_bedrooms",
                         "updated_at")
    return _register(view, view_name)


def v_price_trends(trends: DataFrame, view_name: str | None = "v_price_trends") -> DataFrame:
    view = (trends.select("city", "year_month", "avg_price", "avg_price_per_sqm", "listing_count", "updated_at")
            .orderBy("city", "year_month"))
    return _register(view, view_name)


def v_active_anomalies(alerts: DataFrame, view_name: str | None = "v_active_anomalies") -> DataFrame:
    view = (alerts.where(F.col("is_resolved") == F.lit(False))
            .select("alert_id", "property_id", "anomaly_type", "anomaly_score", "expected_value",
                    "actual_value", "description", "severity", "detected_at")
            .orderBy(F.col("severity").desc(), F.col("detected_at").desc()))
    return _register(view, view_name)


def _register(view: DataFrame, name: str | None) -> DataFrame:
    if name:
        view.createOrReplaceTempView(name)
    return view


def quarantine_summary(quarantined: DataFrame) -> DataFrame:
    """Undecodable messages per reason and topic partition, with their offset range."""
    return (quarantined.groupBy("reason", "partition")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset")))


def listing_price_changes(bronze: DataFrame) -> DataFrame:
    """Per landed listing id: landings, distinct versions, first and last stated price.

    Versions are told apart by a hash of their text. Landings are ordered by ingestion time, then topic partition and offset.
    ``min_by``/``max_by`` combine map-side, so a listing re-posted millions
    of times is reduced in every task before the shuffle.
    """
    from listinglake.functions.text import LISTING_KEYS, field, parse_object, parse_price

    doc = parse_object(F.col("raw_data"))
    priced = bronze.select(
        F.coalesce(F.col("id"), F.lit("unknown")).alias("id"), F.xxhash64("raw_data").alias("version"),
        parse_price(field(doc, LISTING_KEYS["price_text"])).alias("price"),
        F.struct("ingested_at", "kafka_partition", "kafka_offset").alias("_order"))
    return (priced.groupBy("id")
            .agg(F.count(F.lit(1)).alias("landings"),
                 F.count_distinct("version").alias("versions"),
                 F.min_by("price", "_order").alias("first_price"),
                 F.max_by("price", "_order").alias("last_price"))
            .withColumn("price_change", F.col("last_price") - F.col("first_price")))


def withdrawn_listings(features: DataFrame, silver: DataFrame) -> DataFrame:
    """Feature rows whose id no longer occurs in silver (withdrawn listings)."""
    silver_ids = silver.select(F.col("id").alias("_silver_id")).where(F.col("_silver_id").isNotNull()).distinct()
    return (features.join(silver_ids, features["id"] == silver_ids["_silver_id"], "left_anti")
            .select(F.col("id").alias("property_id"), "city", "district", "price", "price_category",
                    "processed_at"))


def alert_resolution_stats(alerts: DataFrame) -> DataFrame:
    """Per alert type and severity: alerts, resolved ones, share resolved, mean hours to resolve."""
    # Zone-less timestamps are subtracted as wall-clock times, whatever the session time zone.
    hours = F.expr("timestampdiff(MICROSECOND, detected_at, resolved_at)") / F.lit(3_600_000_000.0)
    resolved = F.col("is_resolved") == F.lit(True)
    return (alerts.groupBy("anomaly_type", "severity")
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.count_if(resolved).alias("resolved"),
                 (F.count_if(resolved) / F.count(F.lit(1))).alias("resolved_share"),
                 F.avg(F.when(resolved, hours)).alias("avg_hours_to_resolve")))


def model_version_errors(predictions: DataFrame) -> DataFrame:
    """Per stored model version: predictions, mean absolute and squared error, mean absolute percent error."""
    err = F.col("predicted_price") - F.col("actual_price")
    return (predictions.groupBy("model_version", "model_type")
            .agg(F.count(F.lit(1)).alias("predictions"),
                 F.avg(F.abs(err)).alias("mae"),
                 F.sqrt(F.avg(err * err)).alias("rmse"),
                 F.avg(F.when(F.col("actual_price") != 0, F.abs(F.col("prediction_error_pct")))).alias("mape")))


def district_price_ranking(gated: DataFrame) -> DataFrame:
    """Districts of each city ranked by median price per m² (highest first).

    Listings are first aggregated to one row per (city, district) with a
    map-side partial aggregate; the ranking window then sees one row per
    district, so a city holding most listings is still a small group.
    """
    from pyspark.sql import Window

    per_sqm = F.when(F.col("area") > 0, F.try_divide(F.col("price"), F.col("area")))
    keys = ["city", "district"]
    measured = gated.where(per_sqm.isNotNull()).select(
        *[F.coalesce(k, F.lit("Unknown")).alias(k) for k in keys], per_sqm.alias("per_sqm"))
    medians = exact_percentiles(measured, keys, F.col("per_sqm"), {"median_price_per_sqm": 0.5})
    districts = measured.groupBy(*keys).agg(F.count(F.lit(1)).alias("listings")).join(medians, keys)
    order = Window.partitionBy("city").orderBy(F.col("median_price_per_sqm").desc(), F.col("district"))
    return districts.withColumn("rank", F.row_number().over(order).cast("int"))


def trace_listings(documents: DataFrame, messages: DataFrame, bronze: DataFrame, silver: DataFrame,
                   features: DataFrame) -> DataFrame:
    """Where every listing id occurs, and the first layer that lacks it.

    ``messages`` are decoded topic messages; a NULL id counts as ``unknown``.
    Each layer's rows are counted per id before they are shuffled, so a
    heavily re-posted id costs no more than any other.
    """
    counts = ["_documents", "messages", "bronze_rows", "silver_rows", "_passing", "_features"]
    one = F.lit(1)
    passing = F.coalesce((F.col("data_quality_score") >= 0.6) & (F.col("price") > 0), F.lit(False)).cast("int")
    layers = [
        documents.select(F.col("doc_id").alias("id"), one.alias("_documents")),
        messages.select("id", one.alias("messages")),
        bronze.select("id", one.alias("bronze_rows")),
        silver.select("id", one.alias("silver_rows"), passing.alias("_passing")),
        features.select("id", one.alias("_features")),
    ]
    seen = layers[0]
    for layer in layers[1:]:
        seen = seen.unionByName(layer, allowMissingColumns=True)
    per_id = (seen.groupBy(listing_id(F.col("id")).alias("id"))
              .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts]))
    missing = (F.when(F.col("messages") == 0, F.lit("topic")).when(F.col("bronze_rows") == 0, F.lit("bronze"))
               .when(F.col("silver_rows") == 0, F.lit("silver")).when(F.col("_features") == 0, F.lit("features")))
    return per_id.select("id", (F.col("_documents") > 0).alias("in_source"), "messages", "bronze_rows", "silver_rows",
                         (F.col("_passing") > 0).alias("passes_gate"), (F.col("_features") > 0).alias("in_features"),
                         missing.alias("missing_from"))


def prediction_drift_by_city(predictions: DataFrame, features: DataFrame, old: str, new: str) -> DataFrame:
    """Prediction errors of two model versions per city, each over its own predictions.

    A prediction without a feature row or without a city counts under
    ``Unknown``. ``mae_ratio`` above 1 means that the new version is worse.
    """
    cities = features.select("id", "city")
    placed = (predictions.where(F.col("model_version").isin(old, new)).join(cities, "id", "left")
              .withColumn("city", F.coalesce("city", F.lit("Unknown"))))
    error, percent = F.col("prediction_error"), F.col("prediction_error_pct")
    measures = {"count": lambda of: F.count_if(of), "mae": lambda of: F.avg(F.when(of, F.abs(error))),
                "rmse": lambda of: F.sqrt(F.avg(F.when(of, error * error))),
                "mape": lambda of: F.avg(F.when(of, F.abs(percent)))}
    versions = {"old": F.col("model_version") == old, "new": F.col("model_version") == new}
    return (placed.groupBy("city")
            .agg(*[measure(of).alias(f"{version}_{name}") for name, measure in measures.items()
                   for version, of in versions.items()])
            .withColumn("mae_ratio", F.try_divide("new_mae", "old_mae")))
