"""Hand-derived expectations for parsing, scoring, categories, quartiles and alerts."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from listinglake.functions import labels
from listinglake.functions import text as T
from listinglake.operators import clean, market
from listinglake.schemas import BRONZE, FEATURES, SILVER


def column_values(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"t {dtype}")
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


def test_property_type(spark):
    links = ["x/ban-nha-biet-thu/1", "x/ban-biet-thu/2", None, "BAN-NHA-RIENG", "cho-thue-can-ho", "ban-can-ho", "ban-dat-nen"]
    assert column_values(spark, links, T.property_type) == ["Nhà", "Biệt thự", "Khác", "Khác", "Khác", "Căn hộ", "Đất"]


def test_parse_price(spark):
    texts = ["2,5 tỷ", "850 triệu", "2 tỷ 500 triệu", "45 triệu/m²", "Thỏa thuận", "2500000000", "2 Tỷ",
             "1.200,5 tỷ", None, "Tỷ", ""]
    assert column_values(spark, texts, T.parse_price) == [2.5e9, 850e6, 2e9, 45e6, None, None, None, None,
                                                          None, None, None]


def test_parse_price_ignores_decomposed_unit(spark):
    import unicodedata
    nfd = unicodedata.normalize("NFD", "2 tỷ")
    assert column_values(spark, [nfd], T.parse_price) == [None]


def test_parse_area(spark):
    texts = ["75,5 m²", "1.200 m²", "1.200,5 m²", "m²", "0 m²", "75m2", None]
    assert column_values(spark, texts, T.parse_area) == [75.5, 1.2, None, None, 0.0, 75.0, None]


def test_parse_rooms(spark):
    texts = ["3 phòng", "2-3", "10+ phòng", " 3 phòng ", "nhiều", "Studio", None, "99999999999999999999 phòng"]
    assert column_values(spark, texts, T.parse_count) == [3, 2, 10, 3, None, None, None, None]


def test_city_from_address(spark):
    texts = ["1 A, Quận 7, Hồ Chí Minh", "Huế", "Huế,", "Huế, ", None, "a,\tb "]
    assert column_values(spark, texts, T.city_from_address) == ["Hồ Chí Minh", "Huế", None, "", None, "\tb"]


def test_trim_spaces_only(spark):
    assert column_values(spark, ["  a  ", "\tb "], T.trim_spaces) == ["a ", "\tb"]


def test_parse_decimal(spark):
    texts = ["10.77", "10,77", "NaN", "Infinity", "", "1e2", " 5 ", "-3.5", "10d", "106.7196", None]
    assert column_values(spark, texts, T.parse_decimal) == [10.77, None, None, None, None, 100.0, 5.0, -3.5,
                                                            None, 106.7196, None]


def test_parse_posted_date(spark):
    texts = ["15/01/2024", "2024-01-15", "31/02/2024", "Hôm nay", " 2024-01-15 ", "1/1/2024", None]
    d = dt.date(2024, 1, 15)
    assert column_values(spark, texts, T.parse_posted_date) == [d, d, None, None, d, None, None]


# Documents made up for the test.
FULL = ('{"Mức giá": "2 tỷ", "Diện tích": "50 m²", "Địa chỉ": "a, Huế", "Số phòng ngủ": "2", '
        '"Latitude": "1", "Longitude": "2"}')


@pytest.mark.parametrize("doc,score", [
    (FULL, 1.0),
    (FULL.replace("2 tỷ", "Thỏa thuận"), 0.8),
    (FULL.replace("2 tỷ", "thỏa thuận"), 1.0),
    ('{"Latitude": "1"}', 0.0),
    ("{}", 0.0),
    ("{bad", 0.0),
    ('{"Diện tích": null}', 0.2),
    ('{"Mức giá": null}', 0.0),
    ('{"Latitude": NaN, "Longitude": 1}', 0.2),
])
def test_quality_score(spark, doc, score):
    df = spark.createDataFrame([(doc,)], "raw_data string")
    got = df.select(T.quality_score(T.parse_object(F.col("raw_data")))).first()[0]
    assert got == score


def bronze_rows(spark, rows):
    data = [(i, t, dt.datetime(2024, 1, 1), "mongodb", 0, n) for n, (i, t) in enumerate(rows)]
    return spark.createDataFrame(data, BRONZE)


def test_clean_listings_bad_json_row(spark):
    silver = clean.clean_listings(bronze_rows(spark, [(None, "{bad"), ("x", '{"_id": "x", "Latitude": NaN}')]))
    rows = {r["id"]: r for r in silver.collect()}
    assert rows["unknown"]["property_type"] == "Khác" and rows["unknown"]["data_quality_score"] == 0
    assert rows["x"]["latitude"] is None


def test_extract_fields_values(spark):
    doc = '{"Link": "u", "Latitude": 10.50, "Longitude": NaN, "Huyện": null, "Tiêu đề": " t "}'
    row = clean.extract_fields(bronze_rows(spark, [("a", doc)])).first()
    assert row["link"] == "u" and float(row["latitude_text"]) == 10.5 and row["longitude_text"] == "NaN"
    assert row["district_text"] is None and row["title_text"] == " t "


def silver_rows(spark, rows):
    base = dict.fromkeys(SILVER.fieldNames())
    base.update(property_type="Nhà", processed_at=dt.datetime(2024, 1, 1), data_quality_score=1.0)
    return spark.createDataFrame([tuple({**base, **r}[c] for c in SILVER.fieldNames()) for r in rows], SILVER)


def test_quality_gate(spark):
    rows = [dict(id="a", data_quality_score=0.6, price=1.0), dict(id="b", data_quality_score=0.4, price=5.0),
            dict(id="c", price=0.0), dict(id="d", price=None), dict(id="e", data_quality_score=None, price=3.0)]
    gated = clean.quality_gate(silver_rows(spark, rows))
    assert [r.id for r in gated.collect()] == ["a"]


def test_area_category(spark):
    assert column_values(spark, [0.0, 50.0, 100.0, 200.0, None, -1.0], labels.area_category, "double") == [
        "Small", "Medium", "Large", "Very Large", "Very Large", "Small"]


def test_price_quartiles_and_fallbacks(spark):
    rows = [dict(id=str(p), price=p) for p in (1.0, 2.0, 3.0, 10.0)]
    q = market.price_quartiles(silver_rows(spark, rows)).first()
    assert (q.p25, q.p50, q.p75) == (1.75, 2.5, 4.75)
    q = market.price_quartiles(silver_rows(spark, rows).limit(0)).first()
    assert (q.p25, q.p50, q.p75) == (1e9, 3e9, 7e9)


def test_best_per_id_prefers_score_then_time(spark):
    rows = [dict(id="a", data_quality_score=0.6, price=1.0), dict(id="a", data_quality_score=1.0, price=2.0),
            dict(id=None, price=3.0), dict(id="b", price=4.0, processed_at=dt.datetime(2024, 2, 1)),
            dict(id="b", price=5.0, processed_at=dt.datetime(2024, 3, 1))]
    best = {r.id: r.price for r in market.best_per_id(silver_rows(spark, rows)).collect()}
    assert best == {"a": 2.0, "unknown": 3.0, "b": 5.0}


SEEDS = [  # The five seed listings, as silver rows.
    ("s1", "Apartment", 2.5e9, 75.0, 2, 2, "Ho Chi Minh", "District 1", dt.date(2024, 1, 15)),
    ("s2", "House", 5.5e9, 120.0, 3, 2, "Ho Chi Minh", "District 2", dt.date(2024, 1, 20)),
    ("s3", "Apartment", 1.8e9, 55.0, 1, 1, "Hanoi", "Hoan Kiem", dt.date(2024, 2, 1)),
    ("s4", "Villa", 15e9, 300.0, 5, 4, "Ho Chi Minh", "District 7", dt.date(2024, 2, 10)),
    ("s5", "Apartment", 3.2e9, 85.0, 2, 2, "Da Nang", "Hai Chau", dt.date(2024, 2, 15)),
]


def seed_silver(spark):
    return silver_rows(spark, [dict(id=i, property_type=t, price=p, area=a, bedrooms=b, bathrooms=w, city=c,
                                    district=d, posted_date=pd) for i, t, p, a, b, w, c, d, pd in SEEDS])


def feature_rows(spark, prices, city="C", start=0):
    # Feature rows made up for the test: one city, the given prices.
    base = dict.fromkeys(FEATURES.fieldNames())
    rows = []
    for n, p in enumerate(prices):
        row = dict(base, id=f"p{start + n}", price=p, price_per_sqm=None, rooms_total=0, city=city,
                   is_high_value=False, price_category="Budget", area_category="Small",
                   processed_at=dt.datetime(2024, 1, 1))
        rows.append(tuple(row[c] for c in FEATURES.fieldNames()))
    return spark.createDataFrame(rows, FEATURES)


def test_parse_object_rejects_anything_but_one_object(spark):
    # Texts made up for the test, including smuggled members after the object.
    texts = ['{"a":1}}', '{"a":1}, "b": 2', '{"a":1}, "b": {}', '{"a":1}, "v": {}', '{"a":1} xyz', " {} ",
             '{"a": {"b": [1, 2]}}', "null", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(T.parse_object(F.col("t"))).collect()]
    assert got == [None, None, None, None, None, {}, {"a": '{"b":[1,2]}'}, None, None, None]
