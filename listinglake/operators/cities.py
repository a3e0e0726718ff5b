"""City names in addresses that stand for a province under another spelling."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from listinglake.functions.text import LISTING_KEYS, city_from_address, field, parse_object
from listinglake.operators.joins import join_small


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Unicode composition (NFC), which Spark has no function for."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def city_aliases(bronze: DataFrame, names: DataFrame) -> DataFrame:
    """Addresses whose city is a province's name in other words, case or Unicode form.

    ``names`` holds each province's names (``name, province``). The result
    has one row per address text and province with the number of bronze
    rows, and ``difference`` says what keeps the city from being the
    canonical name: its Unicode form, its case, or an alias. Only distinct
    city names are compared, not every row.
    """
    address = field(parse_object(F.col("raw_data")), LISTING_KEYS["address_text"])
    addresses = (bronze.select(address.alias("address_text")).groupBy("address_text")
                 .agg(F.count(F.lit(1)).alias("row_count"))
                 .withColumn("city", city_from_address(F.col("address_text"))))
    canonical = names.select(F.col("province").alias("city")).distinct()
    cities = (addresses.select("city").where(F.col("city").isNotNull()).distinct()
              .join(canonical, "city", "left_anti").withColumn("_city", composed("city")))
    known = (names.select("province", F.explode(F.array("name", "province")).alias("_name"))
             .select("province", composed("province").alias("_province"), F.lower(composed("_name")).alias("_key"))
             .distinct())
    difference = (F.when(F.col("_city") == F.col("_province"), F.lit("unicode"))
                  .when(F.lower("_city") == F.lower("_province"), F.lit("case")).otherwise(F.lit("alias")))
    matched = (cities.withColumn("_key", F.lower("_city")).join(known, "_key")
               .select("city", "province", difference.alias("difference")))
    return join_small(addresses, matched, ["city"]).select("address_text", "city", "province", "difference",
                                                           "row_count")
