"""Stored predictions beside what their listings stated when they were made."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listinglake.operators.joins import materialize
from listinglake.operators.versions import POSITION, landings, stated_prices

ORDER = ["_time", "_is_prediction", *POSITION]


def listing_at_prediction_time(predictions: DataFrame, bronze: DataFrame) -> DataFrame:
    """Each prediction with its listing's latest landing at or before ``predicted_at``.

    Landings at equal times rank by topic partition, then offset. The landing's columns are
    NULL when none is that early, and its price also when it states none.
    ``later_landings`` counts those that came after the prediction. Repeated
    prediction rows count once, and rows without an id are left out.

    Landings and predictions are put in one order per listing and cut into
    blocks that different tasks work on, because one listing can hold a
    large share of all landings. Every block starts from the last landing
    and the number of landings before it.
    """
    landed = landings(stated_prices(bronze), ["price"]).select(
        "id", F.col("landed_at").alias("_time"), F.lit(False).alias("_is_prediction"), *POSITION,
        F.struct("landed_at", *POSITION, F.col("price").alias("stated_price")).alias("_landing"))
    asked = predictions.select("id", F.col("predicted_at").alias("_time"), F.lit(True).alias("_is_prediction"),
                               "model_version", "predicted_price").distinct()
    # Stored, so that a repeated task finds every row in the same block.
    events = materialize(landed.unionByName(asked, allowMissingColumns=True).repartitionByRange("id", *ORDER)
                         .withColumn("_block", F.spark_partition_id()))

    by_block = Window.partitionBy("id").orderBy("_block")
    earlier = by_block.rowsBetween(Window.unboundedPreceding, -1)
    blocks = (events.groupBy("id", "_block")
              .agg(F.max("_landing").alias("_latest"), F.count("_landing").alias("_landings"),
                   F.max("_is_prediction").alias("_asked"))
              .select("id", "_block", "_asked", F.last("_latest", ignorenulls=True).over(earlier).alias("_carried"),
                      F.coalesce(F.sum("_landings").over(earlier), F.lit(0)).alias("_before"),
                      F.sum("_landings").over(Window.partitionBy("id")).alias("_all"))
              .where("_asked"))
    inside = Window.partitionBy("id", "_block").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    placed = (events.withColumns({"_latest": F.last("_landing", ignorenulls=True).over(inside),
                                  "_seen": F.count("_landing").over(inside)})
              .where("_is_prediction").join(blocks, ["id", "_block"]))
    found = placed.withColumn("_found", F.coalesce("_latest", "_carried"))
    return found.select(
        "id", "model_version", F.col("_time").alias("predicted_at"), "predicted_price", "_found.landed_at",
        "_found.kafka_partition", "_found.kafka_offset", "_found.stated_price",
        (F.col("predicted_price") - F.col("_found.stated_price")).alias("error_then"),
        (F.col("_all") - F.col("_before") - F.col("_seen")).alias("later_landings"))
