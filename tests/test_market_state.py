"""The stored market summary and the price index, on hand-built rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from listinglake.operators.market import market_analytics
from listinglake.operators.market_state import add_load, stored_summary
from listinglake.operators.price_index import repeat_price_index, solve_index
from listinglake.plans import table_queries as tq
from listinglake.sources.tables import LayerStore
from tests.compare import same_rows


def listings(spark):
    draw = random.Random(2)
    rows = [(draw.choice(["HN", "SG", None]), "d", draw.choice(["Nhà", "Đất"]), draw.lognormvariate(21, 1),
             draw.choice([None, 0.0, 50.0, 80.5]), draw.choice([None, 2, 3]), k) for k in range(6000)]
    rows.append(("lone", None, "Nhà", 5e9, None, None, 1))
    return spark.createDataFrame(rows, "city string, district string, property_type string, price double, area double,"
                                       " bedrooms long, k int")


@pytest.mark.parametrize("parts", [[0, 1, 2], [2, 0, 1], [0]])
def test_any_split_into_loads_gives_the_full_summary(spark, tmp_path, parts):
    rows, store = listings(spark), LayerStore(spark, str(tmp_path))
    for part in parts:
        load = rows.where(F.col("k") % len(parts) == part)
        assert add_load(store, load, f"load {part}")
        assert not add_load(store, load, f"load {part}")
    found = {r[:3]: r for r in map(tuple, stored_summary(store).collect())}
    wanted = {r[:3]: r for r in map(tuple, market_analytics(rows).collect())}
    prices = {}
    for r in rows.collect():
        prices.setdefault((r.city or "Unknown", r.district or "Unknown", r.property_type), []).append(r.price)
    assert found.keys() == wanted.keys() == prices.keys()
    for key, row in found.items():
        assert same_rows([row[:4] + row[5:]], [wanted[key][:4] + wanted[key][5:]])[0]
        known, slack = np.array(prices[key]), 0.01 * len(prices[key])
        assert min((known <= row[4]).sum(), (known >= row[4]).sum()) >= len(known) / 2 - slack


def test_two_loads_of_silver_equal_one_summary(spark, data_root):
    for folder in ("sf0.01", "odd"):
        found = {r[:3]: r for r in map(tuple, tq.incremental_market_summary(spark, f"{data_root}/{folder}").collect())}
        wanted = {r[:3]: r for r in map(tuple, tq.market_analytics(spark, f"{data_root}/{folder}").collect())}
        assert found.keys() == wanted.keys()
        assert same_rows([r[:4] + r[5:] for r in found.values()], [r[:4] + r[5:] for r in wanted.values()])[0]


def test_index_solves_the_least_squares_fit():
    changes = [("2024-01", "2024-03", 2, 0.3), ("2024-03", "2024-04", 1, -0.1), ("2024-01", "2024-04", 3, 0.9),
               ("2024-06", "2024-07", 1, 0.2)]
    found = solve_index(changes)
    assert [(m, n) for m, n, _ in found] == [("2024-01", 5), ("2024-03", 3), ("2024-04", 4), ("2024-06", 1), ("2024-07", 1)]
    rows = np.array([[1, 0], [1, 0], [-1, 1], [0, 1], [0, 1], [0, 1]], float)
    levels = np.linalg.lstsq(rows, np.array([0.15, 0.15, -0.1, 0.3, 0.3, 0.3]), rcond=None)[0]
    assert [v for _, _, v in found[:3]] == pytest.approx([100, *100 * np.exp(levels)]) and found[3][2] is found[4][2] is None
    assert solve_index([]) == []


def test_index_follows_listings_posted_again(spark):
    def landing(id, price, day, offset):
        return id, f'{{"Mức giá": "{price}"}}', day, 0, offset

    # Made-up postings: "a" rises by half, "b" states no price in March, "c" more than doubles.
    rows = [landing("a", "2 tỷ", "2024-01-05", 1), landing("a", "2,5 tỷ", "2024-03-02", 2), landing("a", "3 tỷ", "2024-03-20", 3),
            landing("a", "Thỏa thuận", "2024-03-25", 4), landing("b", "1 tỷ", "2024-01-01", 5), landing("b", "Thỏa thuận", "2024-03-01", 6),
            landing("c", "1 tỷ", "2024-01-01", 7), landing("c", "2,1 tỷ", "2024-02-01", 8), landing("unknown", "1 tỷ", "2024-01-01", 9),
            landing("unknown", "1,5 tỷ", "2024-02-01", 10)]
    rows += [rows[0]] * 3
    frame = spark.createDataFrame(rows, "id string, raw_data string, day string, kafka_partition int, kafka_offset long")
    found = repeat_price_index(frame.withColumn("ingested_at", F.col("day").cast("timestamp_ntz"))).collect()
    assert [(r.year_month, r.pairs) for r in found] == [("2024-01", 1), ("2024-03", 1)]
    assert math.isclose(found[0].index_value, 100) and math.isclose(found[1].index_value, 150)
