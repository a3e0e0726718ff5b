"""The daily listing feed, predictions beside earlier landings, time on market and trend breaks."""

import datetime as dt
import itertools
import json
import math

import numpy as np

from listinglake.operators.prediction_times import listing_at_prediction_time
from listinglake.operators.time_on_market import time_on_market
from listinglake.operators.trend_breaks import segment_numbers, trend_breaks
from listinglake.plans import table_queries as tq
from listinglake.schemas import BRONZE, PREDICTIONS

DAY = dt.datetime(2024, 5, 1)


def message(listing_id, offset, hours, price="1 tỷ"):
    value = json.dumps({"_id": listing_id, "Địa chỉ": "1 A, Huế", "Mức giá": price}, ensure_ascii=False).encode()
    return value, 0, offset, DAY + dt.timedelta(hours=hours)


def test_feed_holds_every_listing_and_day_of_the_topic(spark, sf001):
    fed = tq.live_listing_feed(spark, sf001).select("id", "day").collect()
    messages = tq.topic.decode_messages(tq.topic_messages(spark, sf001)).where("id <> 'unknown'")
    times = spark.read.parquet(tq.table_path(sf001, tq.TOPIC_TABLE)).selectExpr(
        "partition kafka_partition", "offset kafka_offset", "to_date(timestamp) day")
    expected = messages.join(times, ["kafka_partition", "kafka_offset"]).select("id", "day").distinct().collect()
    assert len(fed) == len(set(fed)) and set(fed) == set(expected)


def landed(listing_id, hours, offset, price=None, **stated):
    doc = {"_id": listing_id, "Mức giá": price} | stated
    return listing_id, json.dumps(doc, ensure_ascii=False), DAY + dt.timedelta(hours=hours), "mongodb", 0, offset


def prediction(listing_id, version, hours):
    return (listing_id, 5e9, 5e9, 0.0, 0.0, version, "forest", "[]", DAY + dt.timedelta(hours=hours))


def test_predictions_of_a_hot_listing_find_their_landing_across_blocks(spark):
    prices = [None if i % 5 == 0 else f"{i} tỷ" for i in range(300)]
    rows = [landed("hot", i // 2, i, p) for i, p in enumerate(prices)] + [landed("calm", 10, 0, "7 tỷ")] * 2
    asked = [prediction("hot", f"v{h}", h) for h in (-1, 0, 33, 149, 500)]
    asked += [prediction("calm", "v1", 10), prediction("calm", "v0", 9), prediction("gone", "v1", 9)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = listing_at_prediction_time(spark.createDataFrame(asked + asked[:2], PREDICTIONS),
                                           spark.createDataFrame(rows, BRONZE)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert {(r.id, r.model_version): (r.kafka_offset, r.stated_price, r.error_then, r.later_landings) for r in found} == {
        ("hot", "v-1"): (None, None, None, 300), ("hot", "v0"): (1, 1e9, 4e9, 298), ("hot", "v33"): (67, 67e9, -62e9, 232),
        ("hot", "v149"): (299, 299e9, -294e9, 0), ("hot", "v500"): (299, 299e9, -294e9, 0),
        ("calm", "v1"): (0, 7e9, -2e9, 0), ("calm", "v0"): (None, None, None, 1), ("gone", "v1"): (None, None, None, 0)}
    assert len(found) == 8


def test_listings_still_online_count_as_at_risk(spark):
    hue = {"Địa chỉ": "1 A, Huế"}
    rows = [landed("three", 0, 0, **hue), landed("three", 72, 1, **hue),
            landed("eight", 0, 2, **hue), landed("eight", 24, 3, **hue | {"Ngày đăng": "24/04/2024"}),
            landed("online", 24 * 95, 4, **hue), landed("online", 24 * 100, 5, **hue),
            landed("elsewhere", 0, 6), landed(None, 0, 7)]
    found = time_on_market(spark.createDataFrame(rows, BRONZE), "Ngày đăng").collect()
    assert sorted((r.city, r.days, r.at_risk, r.left_count, round(r.share_online, 9)) for r in found) == [
        ("Huế", 3, 3, 1, round(2 / 3, 9)), ("Huế", 8, 1, 1, 0.0), ("Unknown", 0, 1, 1, 0.0)]


def best_by_search(levels):
    n = len(levels)
    penalty = np.mean(np.diff(levels) ** 2) * math.log(n) if n > 1 else 0.0
    divisions = []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            parts = np.split(np.asarray(levels), cuts)
            total = sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * k
            divisions.append((round(total, 9), k, cuts, [i for i, p in enumerate(parts, 1) for _ in p]))
    return min(divisions)[3]


def test_segments_equal_an_exhaustive_search():
    random = np.random.default_rng(1)
    series = [[5.0], [5.0] * 7, [1.0, 2.0], [0.0, 1.0, 0.0], [1.0] * 4 + [2.0] * 4, [0.0, 0.0, 5.0, 0.0, 0.0, 0.0]]
    series += [list(random.normal(0, 0.1, 10) + np.repeat(random.normal(0, 1, 2), 5)) for _ in range(30)]
    for levels in series:
        assert segment_numbers(np.asarray(levels)) == best_by_search(levels), levels
        assert segment_numbers(np.asarray(levels) + 21.3) == segment_numbers(np.asarray(levels))


def test_breaks_name_months_levels_and_changes(spark):
    months = [f"2024-{m:02d}" for m in (1, 2, 3, 5, 6, 7, 8, 9)]
    rows = [("Huế", m, 1e9 if i < 4 else 2e9) for i, m in enumerate(months)] + [("Đà Lạt", "2024-01", 3e9)]
    found = trend_breaks(spark.createDataFrame(rows[::-1], "city string, year_month string, avg_price double")).collect()
    assert sorted((r.city, r.segment_no, r.first_month, r.last_month, r.months, round(r.price_level),
                   r.change and round(r.change, 9)) for r in found) == [
        ("Huế", 1, "2024-01", "2024-05", 4, 1e9, None), ("Huế", 2, "2024-06", "2024-09", 4, 2e9, 1.0),
        ("Đà Lạt", 1, "2024-01", "2024-01", 1, 3e9, None)]
