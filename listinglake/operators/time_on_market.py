"""How long listings stay on the market, with those still online counted as such.

The mean age of listings that left is too short, because long-lived ones are
often still online. The estimate here is the share still online after each number of
days, among all listings known to have been on the market that long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listinglake.functions.text import LISTING_KEYS, city_from_address, field, parse_object, parse_posted_date
from listinglake.operators.joins import materialize
from listinglake.operators.market import UNKNOWN
from listinglake.operators.versions import LANDING_ORDER, POSITION, landings


def market_spells(bronze: DataFrame, posted_date_key: str) -> DataFrame:
    """``id, city, start, end`` per known listing id.

    A listing starts with its first landing or the earliest posting date it
    ever states, and ends with its latest landing, whose city counts.
    """
    doc = parse_object(F.col("raw_data"))
    city = F.nullif(city_from_address(field(doc, LISTING_KEYS["address_text"])), F.lit(""))
    stated = bronze.select("id", "ingested_at", *POSITION, F.coalesce(city, F.lit(UNKNOWN)).alias("city"),
                           parse_posted_date(field(doc, posted_date_key)).alias("posted"))
    return landings(stated, ["city", "posted"]).groupBy("id").agg(
        F.max_by("city", F.struct(*LANDING_ORDER)).alias("city"),
        F.least(F.to_date(F.min("landed_at")), F.min("posted")).alias("start"),
        F.to_date(F.max("landed_at")).alias("end"))


def time_on_market(bronze: DataFrame, posted_date_key: str, quiet_days: int = 60) -> DataFrame:
    """Per city and number of days at which a listing left: ``at_risk, left_count, share_online``.

    A listing left when nothing was heard of it for ``quiet_days`` days
    before the latest landing of all. Listings are counted per city, length
    and last day first, so the rest works on few rows however many listings
    a city has.
    """
    days = F.date_diff("end", "start").alias("days")
    spells = materialize(market_spells(bronze, posted_date_key).groupBy("city", days, "end")
                         .agg(F.count(F.lit(1)).alias("_listings")))
    latest = spells.agg(F.max("end")).scalar()
    left = F.when(F.date_diff(latest, F.col("end")) >= quiet_days, F.col("_listings")).otherwise(F.lit(0))
    per_day = spells.withColumn("_left", left).groupBy("city", "days").agg(
        F.sum("_listings").alias("_listings"), F.sum("_left").alias("left_count"))
    longest_first = Window.partitionBy("city").orderBy(F.desc("days"))
    shortest_first = Window.partitionBy("city").orderBy("days")
    at_risk = per_day.withColumn("at_risk", F.sum("_listings").over(longest_first)).where("left_count > 0")
    stayed = F.product(1 - F.col("left_count") / F.col("at_risk"))
    return at_risk.select("city", "days", "at_risk", "left_count", stayed.over(shortest_first).alias("share_online"))
