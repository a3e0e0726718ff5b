"""Round trips and brute-force checks for queries that SQL cannot state."""

import datetime as dt
import json
import math

from pyspark.sql import functions as F
from listinglake.plans import table_queries as tq
from listinglake.schemas import REGISTRY


def test_encoded_messages_round_trip_to_the_documents(spark, sf001):
    docs = {r.doc_id: r.doc for r in tq.table(spark, sf001, "listing_docs").collect()}
    encoded = {r.doc_id: bytes(r.value).decode("utf-8") for r in tq.encode_messages(spark, sf001).collect()}
    assert encoded.keys() == docs.keys()
    checked = 0
    for doc_id, text in docs.items():
        try:
            original = json.loads(text, parse_constant=lambda c: ("bare", c))
        except ValueError:
            assert encoded[doc_id] == text
            continue
        if not isinstance(original, dict):
            assert encoded[doc_id] == text
            continue
        expected = dict(original, _id=doc_id)
        assert json.loads(encoded[doc_id], parse_constant=lambda c: ("bare", c)) == expected
        checked += 1
    assert checked > 0.9 * len(docs)


def test_published_values_are_the_encoded_values(spark, sf001):
    published = sorted(bytes(r.value) for r in tq.publish_messages(spark, sf001).collect())
    encoded = sorted(bytes(r.value) for r in tq.encode_messages(spark, sf001).collect())
    assert published == encoded


def test_conformed_bronze_rows(spark, sf001):
    rows = tq.conform_bronze_rows(spark, sf001)
    assert rows.columns == ["id", "raw_data", "ingested_at", "source", "kafka_partition", "kafka_offset"]
    summary = rows.agg(F.count_distinct("ingested_at"), F.count_distinct("source"), F.first("source")).first()
    assert tuple(summary) == (1, 1, "mongodb")
    assert rows.count() == tq.decode_messages(spark, sf001).count()


def _rank_ok(values, value, q, n, slack):
    at_most = sum(1 for v in values if v <= value)
    at_least = sum(1 for v in values if v >= value)
    return value in values and at_most >= q * n - slack * n and at_least >= (1 - q) * n - slack * n


def test_approximate_quartiles_within_rank_error(spark, sf001):
    prices = [r.price for r in tq.quality_gate(spark, sf001).select("price").collect()]
    approx = tq.approx_price_quartiles(spark, sf001).first()
    for q, value in zip((0.25, 0.5, 0.75), approx):
        assert _rank_ok(prices, value, q, len(prices), 0.01)
    assert approx.p25 <= approx.p50 <= approx.p75


def test_approximate_medians_within_rank_error(spark, sf001):
    gated = tq.quality_gate(spark, sf001).select(
        *[F.coalesce(c, F.lit("Unknown")).alias(c) for c in ("city", "district", "property_type")], "price")
    groups = {}
    for r in gated.collect():
        groups.setdefault((r.city, r.district, r.property_type), []).append(r.price)
    for r in tq.approx_market_medians(spark, sf001).collect():
        values = groups[(r.city, r.district, r.property_type)]
        assert r.total_listings == len(values)
        assert _rank_ok(values, r.median_price, 0.5, len(values), 0.01)


def registry_rows(spark, versions):
    # Registry entries made up for the test.
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(f"id-{v}", "House Price Predictor", v, "RandomForestRegressor", t, "{}", None,
                                   v != "v0.8.0", t, t) for v in versions], REGISTRY)


def metrics_row(spark):
    # Metrics made up for the test.
    return spark.createDataFrame([(0.9, 0.5, 1.0, 2.0, 80, 20)],
                                 "train_r2 double, test_r2 double, test_mae double, test_rmse double, "
                                 "train_samples bigint, test_samples bigint")


def test_listing_features_one_row_per_gated_id(spark, sf001):
    features = tq.listing_features(spark, sf001)
    gated_ids = tq.quality_gate(spark, sf001).select(F.coalesce("id", F.lit("unknown"))).distinct().count()
    assert features.count() == features.select("id").distinct().count() == gated_ids
