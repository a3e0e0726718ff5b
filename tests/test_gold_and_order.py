"""Merges into the gold tables, the chosen row per id, exact percentiles and the order of reports."""

import datetime as dt
import json

import numpy as np
import pytest

from listinglake.operators import reports
from listinglake.plans import table_queries
from listinglake.plans import jobs
from listinglake.schemas import LAYER_TABLES
from listinglake.sources.tables import LayerStore

OLD, NOW = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)


def rows_of(spark, table, *rows):
    """Rows of a layer table from dictionaries; columns not named are NULL."""
    schema = LAYER_TABLES[table]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def listing(city, price, area=50.0, **more):
    # A cleaned listing made up for the test.
    return {"id": f"{city}{price}", "city": city, "district": "D", "property_type": "Nhà", "price": price, "area": area,
            "data_quality_score": 0.8, "posted_date": dt.date(2024, 5, 3), **more}


@pytest.fixture
def store(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    store.append("silver", rows_of(spark, "silver", listing("A", 1e9), listing("A", 4e9), listing("B", 2e9, None)))
    return store


def test_merged_market_keeps_old_groups_and_lets_nulls_overwrite(spark, store):
    key = {"district": "D", "property_type": "Nhà", "updated_at": OLD}
    store.append("market_analytics", rows_of(spark, "market_analytics", {"city": "B", "avg_area": 9.0, **key},
                                             {"city": "Gone", "avg_area": 7.0, **key}))
    for _ in range(2):
        jobs.refresh_gold(store, NOW)
        found = {r.city: r for r in store.read("market_analytics").collect()}
        assert sorted(found) == ["A", "B", "Gone"]
        assert (found["A"].median_price, found["A"].total_listings, found["A"].updated_at) == (2.5e9, 2, NOW)
        assert (found["B"].avg_area, found["B"].updated_at) == (None, NOW)
        assert (found["Gone"].avg_area, found["Gone"].updated_at) == (7.0, OLD)


def test_merged_trends_keep_old_months(spark, store):
    month = {"avg_price": 5.0, "listing_count": 3, "updated_at": OLD}
    store.append("price_trends", rows_of(spark, "price_trends", {"city": "A", "year_month": "2024-05", **month},
                                         {"city": "A", "year_month": "2024-04", **month}))
    for _ in range(2):
        jobs.refresh_gold(store, NOW)
        found = {(r.city, r.year_month): (r.avg_price, r.listing_count, r.updated_at)
                 for r in store.read("price_trends").collect()}
        assert found == {("A", "2024-05"): (2.5e9, 2, NOW), ("A", "2024-04"): (5.0, 3, OLD), ("B", "2024-05"): (2e9, 1, NOW)}


def test_silver_takes_the_best_then_the_earliest_row_of_an_id(spark, tmp_path):
    def landed(id_, partition, offset, **doc):
        # A listing document made up for the test.
        return {"id": id_, "raw_data": json.dumps({"_id": id_, **doc}, ensure_ascii=False),
                "kafka_partition": partition, "kafka_offset": offset}

    full = {"Mức giá": "2 tỷ", "Diện tích": "50 m²"}
    store = LayerStore(spark, str(tmp_path))
    store.append("bronze", rows_of(
        spark, "bronze", landed("a", 0, 1, **{"Tiêu đề": "poor"}), landed("a", 1, 9, **full, **{"Tiêu đề": "late"}),
        landed("a", 1, 5, **full, **{"Tiêu đề": "first"}), landed("a", 2, 0, **full, **{"Tiêu đề": "other"}),
        landed("b", 0, 7, **full, **{"Tiêu đề": "only"})))
    assert jobs.refresh_silver(store, NOW).counts == {"pending": 5}
    assert {r.id: r.description for r in store.read("silver").collect()} == {"a": "first", "b": "only"}
    assert jobs.refresh_silver(store, NOW).counts == {"pending": 0}


def test_reports_come_in_order(spark):
    features = rows_of(spark, "features", *({"price_category": c} for c in ("Luxury", "Budget", "Premium", "Standard")))
    assert [r[0] for r in reports.category_distribution(features).collect()] == ["Budget", "Standard", "Premium", "Luxury"]
    silver = rows_of(spark, "silver", *({"data_quality_score": s} for s in (0.2, 1.0, 0.6, 0.8, 0.0)))
    bands = [r[0] for r in reports.quality_distribution(silver).collect()]
    assert len(bands) > 2 and bands == sorted(bands, reverse=True)
    alerts = rows_of(spark, "anomaly_alerts", *({"anomaly_type": t, "severity": s, "is_resolved": False, "detected_at": d}
                     for t, s, d in (("Y", "HIGH", OLD), ("X", "MEDIUM", OLD), ("X", "HIGH", NOW), ("Y", "MEDIUM", NOW))))
    assert [tuple(r)[:2] for r in reports.anomaly_summary(alerts).collect()] == [
        ("X", "HIGH"), ("X", "MEDIUM"), ("Y", "HIGH"), ("Y", "MEDIUM")]
    assert [(r.severity, r.detected_at) for r in reports.v_active_anomalies(alerts, None).collect()] == [
        ("MEDIUM", NOW), ("MEDIUM", OLD), ("HIGH", NOW), ("HIGH", OLD)]


def test_market_summary_reads_the_rows_once(spark, sf001):
    plan = table_queries.market_analytics(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
