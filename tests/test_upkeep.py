"""Resolving outdated alerts, validating layers, price ranges, and what ingestion and landing count."""

import datetime as dt

import numpy as np

from listinglake.operators.price_intervals import price_intervals
from listinglake.operators.validation import Rules, validate_layers
from listinglake.plans import jobs
from listinglake.schemas import ALERTS, BRONZE, DOCUMENTS, FEATURES, SILVER
from listinglake.session import new_work_folder
from listinglake.sources.tables import LayerStore

DAY = dt.datetime(2024, 5, 1)


def feature(listing_id, price, city="Huế", area=50.0, lat=None):
    return (listing_id, price, None if price is None else price / area, area, None, None, 0, city, None, lat, None, False,
            "Budget", "Small", DAY)


def alert(number, listing_id, kind="PRICE_OUTLIER", resolved=False):
    return (str(number), listing_id, kind, 5.0, 1.0, 2.0, "text", "HIGH", DAY, resolved, DAY if resolved else None)


def test_only_open_alerts_that_no_longer_hold_are_resolved(spark):
    rows = [feature(f"n{i}", 1e9) for i in range(20)] + [feature("far", 9e9), feature("few", 9e9, "Vinh"),
                                                         feature("nowhere", 9e9, None)]
    alerts = [alert(0, "far"), alert(1, "far", "PRICE_PER_SQM_OUTLIER"), alert(2, "n1"), alert(3, "few"),
              alert(4, "nowhere"), alert(5, "gone"), alert(6, "gone", "OTHER_KIND"), alert(7, "gone", resolved=True)]
    store = LayerStore(spark, new_work_folder(spark, "alerts"))
    assert jobs.resolve_alerts(store).counts == {"checked": 0, "resolved": 0}
    store.append("features", spark.createDataFrame(rows, FEATURES))
    store.append("anomaly_alerts", spark.createDataFrame(alerts, ALERTS))
    later = DAY + dt.timedelta(days=9)
    assert jobs.resolve_alerts(store, later).counts == {"checked": 6, "resolved": 4}
    found = {r.alert_id: (r.is_resolved, r.resolved_at) for r in store.read("anomaly_alerts").collect()}
    assert found == {str(i): (True, later) if i in (2, 3, 4, 5) else (i == 7, DAY if i == 7 else None) for i in range(8)}
    assert jobs.resolve_alerts(store, later + dt.timedelta(days=1)).counts == {"checked": 2, "resolved": 0}
    assert found == {r.alert_id: (r.is_resolved, r.resolved_at) for r in store.read("anomaly_alerts").collect()}


def test_validation_counts_failing_rows_and_reports_clean_and_empty_tables(spark):
    first = spark.createDataFrame([("a",), ("b",)], "id string")
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), (None, 1), (None, 1), ("z", 1)], "id string, v int")
    rules = {"rows": Rules(["id", "v"], "first"), "first": Rules(["id"])}

    def failed(tables):
        return {(r.table_name, r.check_name): (r.rows_checked, r.rows_failed)
                for r in validate_layers(tables, rules).collect()}

    clean = {("first", "key_missing"): (2, 0), ("first", "key_repeated"): (2, 0)}
    assert failed({"rows": rows, "first": first}) == clean | {
        ("rows", "key_missing"): (6, 2), ("rows", "key_repeated"): (6, 2), ("rows", "not_upstream"): (6, 1)}
    assert failed({"rows": rows.where("false"), "first": first}) == clean | {
        ("rows", c): (0, 0) for c in ("key_missing", "key_repeated", "not_upstream")}


def test_price_ranges_hold_nine_times_in_ten_and_follow_the_listing(spark):
    random = np.random.default_rng(3)
    areas = random.uniform(20, 200, 6000)
    prices = areas * 1e7 * random.lognormal(0, 0.3, 6000)
    rows = [feature(f"{i:05d}", float(p), area=float(a)) for i, (a, p) in enumerate(zip(areas, prices))]
    features = spark.createDataFrame(rows, FEATURES)
    blank = dict.fromkeys(SILVER.fieldNames())
    silver = [blank | {"id": i, "price": p, "area": 100.0, "data_quality_score": 0.5, "processed_at": DAY}
              for i, p in (("new", None), ("new", 0.0), ("sold", None), ("sold", 5e9), ("00001", None), (None, None))]
    found = price_intervals(features, spark.createDataFrame([tuple(r.values()) for r in silver], SILVER)).collect()
    assert [r.id for r in found if r.split == "unpriced"] == ["new"]
    tested = [r for r in found if r.split == "test"]
    inside = np.mean([r.low_price <= r.actual_price <= r.high_price for r in tested])
    assert len(tested) > 1000 and abs(inside - 0.9) <= 1.5 / len(tested) ** 0.5
    assert np.mean([r.high_price - r.low_price for r in found]) < 0.7 * (np.percentile(prices, 95) - np.percentile(prices, 5))
    assert price_intervals(features.limit(99), features.sparkSession.createDataFrame([], SILVER)) is None


def test_ingestion_counts_documents_while_choosing_them(spark):
    docs = spark.createDataFrame([(str(i), '{"n": 1}', DAY) for i in range(9)], DOCUMENTS)
    bronze = spark.createDataFrame([(str(i), "{}", DAY, "mongodb", 0, i) for i in range(9)], BRONZE)

    def counts(docs, bronze, **kwargs):
        return jobs.ingest(docs, bronze, new_work_folder(spark, "topic"), **kwargs)[1].counts

    assert counts(docs, bronze.where("kafka_offset < 4"), cap=2) == {"read": 9, "skipped": 4, "published": 2}
    assert counts(docs, bronze.where("false"), cap=None) == {"read": 9, "skipped": 0, "published": 9}
    assert counts(docs, bronze) == {"read": 9, "skipped": 9, "published": 0}
    assert counts(docs.where("false"), bronze) == {"read": 0, "skipped": 0, "published": 0}
