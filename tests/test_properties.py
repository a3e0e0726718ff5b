"""Properties: parsing never raises, and results do not depend on partitioning."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from listinglake.functions import text as T
from listinglake.operators import clean, market, reports
from listinglake.plans import table_queries as tq
from tests.compare import rows_of_spark, same_rows

ALPHABET = st.sampled_from(list("0123456789.,- tỷtriệum²{}[]\":NaTỷabc\t"))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=ALPHABET, max_size=20), min_size=1, max_size=30))
def test_parsers_never_raise(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select(T.parse_price(F.col("t")), T.parse_area(F.col("t")), T.parse_count(F.col("t")),
                    T.parse_decimal(F.col("t")), T.city_from_address(F.col("t")), T.parse_posted_date(F.col("t")),
                    T.quality_score(T.parse_object(F.col("t"))))
    assert len(out.collect()) == len(texts)


def test_results_ignore_partitioning(spark, data_root):
    tables = os.path.join(data_root, "odd")
    silver = tq.silver(spark, tables)
    shuffled = silver.repartition(13).orderBy(F.rand(7))
    for op in (lambda s: market.market_analytics(clean.quality_gate(s)),
               lambda s: market.listing_features(s).drop("processed_at"),
               reports.quality_distribution):
        ok, why = same_rows(rows_of_spark(op(silver)), rows_of_spark(op(shuffled)))
        assert ok, why
