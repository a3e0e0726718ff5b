"""Follow the listing topic and pass every listing on once per day.

Spark's own stream state remembers which listings were passed on, and forgets
them once no message that old is allowed any more. The feed is a folder of
Parquet files written by Spark's file sink, whose log makes every batch count once,
also when the stream is stopped and started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructType

from listinglake.functions.text import ID_KEY, LISTING_KEYS, city_from_address, field, parse_object, parse_price
from listinglake.operators.clean import UNKNOWN_ID
from listinglake.sources.tables import read_parquet
from listinglake.sources.topic import message_text, select_where

FEED = (StructType().add("id", StringType()).add("day", DateType()).add("kafka_partition", IntegerType())
        .add("kafka_offset", LongType()).add("price", DoubleType()).add("city", StringType()))
# A listing posted very often is first reduced in this many tasks.
SPREAD = 32


def listing_offers(messages: DataFrame) -> DataFrame:
    """Messages that hold a listing with an id, with their ``timestamp`` and the feed's columns."""
    doc = parse_object(message_text(F.col("value")))
    read = messages.select(
        "timestamp", field(doc, ID_KEY).alias("id"), F.to_date("timestamp").alias("day"),
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.round(parse_price(field(doc, LISTING_KEYS["price_text"]))).alias("price"),
        city_from_address(field(doc, LISTING_KEYS["address_text"])).alias("city"))
    return select_where(read, F.col("id") != F.lit(UNKNOWN_ID), [F.col(c) for c in read.columns])


def once_per_day(offers: DataFrame, allowed_delay: str) -> DataFrame:
    """The first offer of every listing and day that arrives.

    ``allowed_delay`` is how much older than the newest message a message may
    be; older ones are dropped. It must be at least a day, so that a listing
    is remembered as long as messages of its day can come. The first of the two steps
    only takes repeats out of the way of the second, which would otherwise
    get all messages of one listing in one task.
    """
    # Watermarks need an instant; the day is already taken from the time as stored.
    timed = offers.withColumn("_sent_at", F.col("timestamp").cast("timestamp")).withWatermark("_sent_at", allowed_delay)
    spread = timed.withColumn("_spread", F.pmod("kafka_offset", F.lit(SPREAD)))
    return (spread.dropDuplicatesWithinWatermark(["id", "day", "_spread"])
            .dropDuplicatesWithinWatermark(["id", "day"]).select(*FEED.fieldNames()))


def follow_feed(stream: DataFrame, folder: str, allowed_delay: str = "7 days") -> None:
    """Add to the feed in ``folder`` what the topic holds beyond the progress stored there."""
    (once_per_day(listing_offers(stream), allowed_delay).writeStream.format("parquet").outputMode("append")
     .option("checkpointLocation", f"{folder}/progress").option("path", f"{folder}/feed")
     .trigger(availableNow=True).start().awaitTermination())


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """All listings passed on so far: ``id, day, kafka_partition, kafka_offset, price, city``."""
    return read_parquet(spark, f"{folder}/feed", FEED)
