"""Edits carried to silver, edit history, supply counts, local prices and a whole run."""

import datetime as dt
import json
import math

import pyarrow as pa
from pyspark.sql import functions as F
from listinglake.operators.clean import clean_listings
from listinglake.operators.versions import edit_history
from listinglake.plans import jobs
from listinglake.plans import table_queries as tq
from listinglake.schemas import BRONZE, SILVER
from listinglake.session import new_work_folder
from listinglake.sources.tables import LayerStore

DAY = dt.datetime(2024, 5, 1)


def landed(listing_id, price, offset, hours, bedrooms=None):
    doc = {"_id": listing_id, "Mức giá": price, "Số phòng ngủ": bedrooms, "Ngày đăng": "02/05/2024"}
    return listing_id, json.dumps(doc, ensure_ascii=False), DAY + dt.timedelta(hours=hours), "mongodb", 0, offset


def test_edits_replace_older_silver_rows_and_leave_the_rest(spark):
    store = LayerStore(spark, new_work_folder(spark, "edits"))
    first = spark.createDataFrame([landed("a", "1 tỷ", 0, 0), landed(None, "5 tỷ", 9, 0)], BRONZE)
    others = spark.createDataFrame([(i,) + (None,) * 14 for i in ("z", "z", None)], SILVER)
    store.append("silver", clean_listings(first.where("id = 'a'")).union(others))
    # Position 0 is landed again after the edit at position 1; it stays the older version.
    again = [landed("a", "2 tỷ", 1, 1), landed("a", "1 tỷ", 0, 2), landed("b", "3 tỷ", 2, 1)]
    store.append("bronze", first.union(spark.createDataFrame(again, BRONZE)))
    for _ in range(2):
        jobs.apply_edits(store, posted_date_key="Ngày đăng")
        rows = [(r.id, r.price, r.posted_date) for r in store.read("silver").collect()]
        assert sorted(rows, key=str) == sorted([
            ("a", 2e9, dt.date(2024, 5, 2)), ("b", 3e9, dt.date(2024, 5, 2)), ("z", None, None), ("z", None, None),
            (None, None, None)], key=str)


def test_history_of_a_hot_listing_is_right_across_blocks(spark):
    prices = [None if i % 7 == 0 else f"{i // 5 % 3 + 1} tỷ" for i in range(400)]
    rows = [landed("hot", p, i, i) for i, p in enumerate(prices)] + [landed("calm", "1 tỷ", i, i) for i in range(20)]
    values = [None if p is None else float(p.split()[0]) * 1e9 for p in prices]
    expected = []
    for value in values:
        if expected and expected[-1][0] == value:
            expected[-1][1] += 1
        else:
            expected.append([value, 1])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = edit_history(spark.createDataFrame(rows, BRONZE)).orderBy("version_no").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert [[r.price, r.landings] for r in found] == expected
    assert [r.previous_price for r in found] == [None] + [e[0] for e in expected[:-1]]
    assert [r.version_no for r in found] == list(range(1, len(expected) + 1))


def test_last_value_of_a_repeated_key_counts(spark):
    raw = '{"Mức giá": "1 tỷ", "Mức giá": "2 tỷ"}'
    bronze = spark.createDataFrame([("a", raw, DAY, "mongodb", 0, 0)], BRONZE)
    assert clean_listings(bronze).first().price == 2e9


def message(listing_id, offset, hours, city="Huế"):
    value = json.dumps({"_id": listing_id, "Địa chỉ": f"1 A, {city}"}, ensure_ascii=False).encode()
    return value, 0, offset, DAY + dt.timedelta(hours=hours)


def km(a, b):
    (lat1, lon1), (lat2, lon2) = [[math.radians(v) for v in p] for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(h)))


def test_whole_run_leaves_dated_trends(spark, sf001):
    trends = tq.refresh_all(spark, sf001)
    dated = trends.where(F.col("year_month").rlike("^[0-9]{4}-[0-9]{2}$") & (F.col("listing_count") > 0))
    assert 0 < trends.count() == dated.count()
