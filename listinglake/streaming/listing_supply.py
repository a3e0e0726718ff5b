"""Follow the listing topic and keep daily counts of new and re-posted listings.

Each micro-batch is reduced to the first posting of every listing in it and
to message counts per day and city. Both are stored under the batch's number,
so a repeated batch replaces its own figures. A late message can turn a
posting that was counted as new into a re-post; the counts are therefore
added up from the stored figures when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructType, TimestampNTZType

from listinglake.functions.text import ID_KEY, LISTING_KEYS, city_from_address, field, parse_object
from listinglake.operators.clean import UNKNOWN_ID
from listinglake.operators.market import UNKNOWN
from listinglake.sources.tables import read_parquet
from listinglake.sources.topic import message_text, select_where

POSTING = (StructType().add("timestamp", TimestampNTZType()).add("partition", IntegerType())
           .add("offset", LongType()).add("city", StringType()))
FIRST_POSTINGS = StructType().add("id", StringType()).add("posting", POSTING)
DAILY_MESSAGES = StructType().add("day", DateType()).add("city", StringType()).add("messages", LongType())


def postings(messages: DataFrame) -> DataFrame:
    """Messages that hold a listing with an id: ``id, timestamp, partition, offset, city``.

    The city is the end of the address; without one it is ``Unknown``.
    """
    doc = parse_object(message_text(F.col("value")))
    city = F.nullif(city_from_address(field(doc, LISTING_KEYS["address_text"])), F.lit(""))
    read = messages.select(field(doc, ID_KEY).alias("id"), "timestamp", "partition", "offset",
                           F.coalesce(city, F.lit(UNKNOWN)).alias("city"))
    return select_where(read, F.col("id") != F.lit(UNKNOWN_ID), [F.col(c) for c in read.columns])


def follow_supply(stream: DataFrame, folder: str) -> None:
    """Read what the topic holds beyond the progress stored in ``folder`` and store its figures there."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        posted = postings(batch).persist()
        first = F.min(F.struct("timestamp", "partition", "offset", "city")).alias("posting")
        posted.groupBy("id").agg(first).write.mode("overwrite").parquet(f"{folder}/first_postings/batch={batch_id}")
        (posted.groupBy(F.to_date("timestamp").alias("day"), "city").agg(F.count(F.lit(1)).alias("messages"))
         .write.mode("overwrite").parquet(f"{folder}/daily_messages/batch={batch_id}"))
        posted.unpersist()

    (stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{folder}/progress")
     .trigger(availableNow=True).start().awaitTermination())


def daily_supply(spark: SparkSession, folder: str) -> DataFrame:
    """New and re-posted listings per day and city, from all figures stored so far."""
    firsts = (read_parquet(spark, f"{folder}/first_postings", FIRST_POSTINGS)
              .groupBy("id").agg(F.min("posting").alias("posting"))
              .groupBy(F.to_date("posting.timestamp").alias("day"), F.col("posting.city").alias("city"))
              .agg(F.count(F.lit(1)).alias("_new")))
    messages = (read_parquet(spark, f"{folder}/daily_messages", DAILY_MESSAGES)
                .groupBy("day", "city").agg(F.sum("messages").alias("_messages")))
    new = F.coalesce("_new", F.lit(0))
    return messages.join(firsts, ["day", "city"], "left").select(
        "day", "city", new.alias("new_listings"), (F.col("_messages") - new).alias("reposts"))
