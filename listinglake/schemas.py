"""Declared schemas of the source shapes and of every layer table.

Tables are created with these columns and types and never inferred. Audit
timestamps are zone-less (``timestamp_ntz``); prices are VND doubles.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType, BooleanType, DateType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, L, I, B = StringType(), DoubleType(), LongType(), IntegerType(), BooleanType()
TS = TimestampNTZType()

DOCUMENTS = _schema(("doc_id", S), ("doc", S), ("updated_at", TS))

TOPIC = _schema(("value", BinaryType()), ("partition", I), ("offset", L))

TIMED_TOPIC = _schema(*[(f.name, f.dataType) for f in TOPIC], ("timestamp", TS))

TOPIC_RECORD = _schema(("partition", I), ("offset", L), ("key", BinaryType()), ("value", BinaryType()))

BRONZE = _schema(("id", S), ("raw_data", S), ("ingested_at", TS), ("source", S),
                 ("kafka_partition", I), ("kafka_offset", L))

SILVER = _schema(("id", S), ("property_type", S), ("price", D), ("area", D),
                 ("bedrooms", L), ("bathrooms", L), ("location", S), ("city", S),
                 ("district", S), ("latitude", D), ("longitude", D), ("description", S),
                 ("posted_date", DateType()), ("processed_at", TS), ("data_quality_score", D))

FEATURES = _schema(("id", S), ("price", D), ("price_per_sqm", D), ("area", D),
                   ("bedrooms", L), ("bathrooms", L), ("rooms_total", L), ("city", S),
                   ("district", S), ("latitude", D), ("longitude", D), ("is_high_value", B),
                   ("price_category", S), ("area_category", S), ("processed_at", TS))

MARKET = _schema(("city", S), ("district", S), ("property_type", S), ("avg_price", D),
                 ("median_price", D), ("min_price", D), ("max_price", D),
                 ("avg_price_per_sqm", D), ("total_listings", L), ("avg_area", D),
                 ("avg_bedrooms", D), ("updated_at", TS))

TRENDS = _schema(("city", S), ("year_month", S), ("avg_price", D), ("avg_price_per_sqm", D),
                 ("listing_count", L), ("updated_at", TS))

PREDICTIONS = _schema(("id", S), ("predicted_price", D), ("actual_price", D),
                      ("prediction_error", D), ("prediction_error_pct", D),
                      ("model_version", S), ("model_type", S), ("features_used", S),
                      ("predicted_at", TS))

IMPORTANCE = _schema(("model_version", S), ("model_type", S), ("feature_name", S),
                     ("importance_score", D), ("rank", I), ("created_at", TS))

REGISTRY = _schema(("model_id", S), ("model_name", S), ("model_version", S), ("model_type", S),
                   ("training_date", TS), ("metrics", S), ("parameters", S), ("is_active", B),
                   ("created_at", TS), ("updated_at", TS))

ALERTS = _schema(("alert_id", S), ("property_id", S), ("anomaly_type", S),
                 ("anomaly_score", D), ("expected_value", D), ("actual_value", D),
                 ("description", S), ("severity", S), ("detected_at", TS),
                 ("is_resolved", B), ("resolved_at", TS))

PROVINCE_NAMES = _schema(("name", S), ("province", S))

QUARANTINE = _schema(("partition", I), ("offset", L), ("reason", S), ("value", BinaryType()))
QUARANTINE_TABLE = "bronze_quarantine"

# Per market group what all loads so far add up to; rows with a load only record that it was added.
MARKET_STATE = _schema(("city", S), ("district", S), ("property_type", S), ("sum_price", D), ("sum_per_sqm", D),
                       ("sum_area", D), ("sum_bedrooms", D), ("known_price", L), ("known_per_sqm", L), ("known_area", L),
                       ("known_bedrooms", L), ("min_price", D), ("max_price", D), ("prices", BinaryType()), ("load", S))
MARKET_STATE_TABLE = "market_state"

# Layer table name -> declared schema.
LAYER_TABLES: dict[str, StructType] = {
    "bronze": BRONZE,
    "silver": SILVER,
    "features": FEATURES,
    "market_analytics": MARKET,
    "price_trends": TRENDS,
    "price_predictions": PREDICTIONS,
    "feature_importance": IMPORTANCE,
    "model_registry": REGISTRY,
    "anomaly_alerts": ALERTS,
    QUARANTINE_TABLE: QUARANTINE,
    MARKET_STATE_TABLE: MARKET_STATE,
}

SILVER_COLUMNS = [f.name for f in SILVER.fields]
FEATURE_COLUMNS = [f.name for f in FEATURES.fields]
