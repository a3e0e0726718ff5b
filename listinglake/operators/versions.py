"""What re-posted listings looked like over time: landings, latest texts, edits.

A listing that is posted again lands in bronze under the same id. The same
topic position may be landed more than once; such rows are copies of one
landing, which counts from its earliest time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listinglake.functions.text import LISTING_KEYS, field, parse_count, parse_object, parse_price
from listinglake.operators.clean import UNKNOWN_ID
from listinglake.operators.joins import materialize

POSITION = ["kafka_partition", "kafka_offset"]
LANDING_ORDER = ["landed_at", *POSITION]


def landings(bronze: DataFrame, values: list[str]) -> DataFrame:
    """One row per landing of a known id, with its earliest time and the ``values`` columns."""
    first = F.min(F.struct(F.col("ingested_at").alias("landed_at"), *values))
    known = bronze.where(F.col("id").isNotNull() & (F.col("id") != F.lit(UNKNOWN_ID)))
    return known.groupBy("id", *POSITION).agg(first.alias("_first")).select("id", *POSITION, "_first.*")


def stated_prices(bronze: DataFrame) -> DataFrame:
    """Bronze rows with the price (in whole VND) and bedrooms that their texts state."""
    doc = parse_object(F.col("raw_data"))
    return bronze.select(
        "id", "ingested_at", *POSITION,
        F.round(parse_price(field(doc, LISTING_KEYS["price_text"]))).alias("price"),
        parse_count(field(doc, LISTING_KEYS["bedrooms_text"])).alias("bedrooms"))


def latest_landings(bronze: DataFrame) -> DataFrame:
    """Each known id's latest landed text, by time, then topic partition, then offset."""
    latest = F.max(F.struct(*LANDING_ORDER, "raw_data")).alias("_latest")
    return landings(bronze, ["raw_data"]).groupBy("id").agg(latest).select("id", "_latest.*")


def edit_history(bronze: DataFrame) -> DataFrame:
    """The successive versions of each listing id that has at least two.

    A version is an unbroken run of landings with equal price (in whole VND)
    and equal bedrooms. One listing can hold a large share of all landings,
    so its landings are ordered in blocks that different tasks work on:
    versions are first counted within blocks, and the few rows per id and
    block tell at which version number each block starts.
    """
    stated = stated_prices(bronze)
    # Stored, so that a repeated task finds every row in the same block.
    blocks = materialize(landings(stated, ["price", "bedrooms"]).repartitionByRange("id", *LANDING_ORDER)
                         .withColumn("_block", F.spark_partition_id()))

    state, order = F.struct("price", "bedrooms"), F.struct(*LANDING_ORDER)
    inside = Window.partitionBy("id", "_block").orderBy(*LANDING_ORDER)
    before = F.lag(state).over(inside)
    marked = blocks.withColumn("_edited", (before.isNotNull() & ~state.eqNullSafe(before)).cast("int"))

    by_block = Window.partitionBy("id").orderBy("_block")
    opens = F.lag("_last").over(by_block)
    starts = (marked.groupBy("id", "_block")
              .agg(F.min_by(state, order).alias("_first"), F.max_by(state, order).alias("_last"),
                   F.sum("_edited").alias("_edits"))
              .withColumn("_opens", (opens.isNull() | ~F.col("_first").eqNullSafe(opens)).cast("int"))
              .select("id", "_block",
                      (F.sum(F.col("_edits") + F.col("_opens")).over(by_block) - F.col("_edits")).alias("_start"),
                      F.sum(F.col("_edits") + F.col("_opens")).over(Window.partitionBy("id")).alias("_versions")))
    versions = (marked.join(starts.where("_versions > 1"), ["id", "_block"])
                .withColumn("version_no", (F.col("_start") + F.sum("_edited").over(inside)).cast("int"))
                .groupBy("id", "version_no")
                .agg(F.first("price").alias("price"), F.first("bedrooms").alias("bedrooms"),
                     F.min("landed_at").alias("first_landed_at"), F.count(F.lit(1)).alias("landings")))
    previous = versions.select("id", (F.col("version_no") + 1).alias("version_no"),
                               F.col("price").alias("previous_price"), F.col("bedrooms").alias("previous_bedrooms"))
    return versions.join(previous, ["id", "version_no"], "left").select(
        "id", "version_no", "price", "bedrooms", "previous_price", "previous_bedrooms", "first_landed_at", "landings")
