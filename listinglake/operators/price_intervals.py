"""Price ranges that hold the true price with a stated chance.

A forest's prediction says nothing about its error. Part of the training rows is
therefore kept from the forest, and the prices found there among similar
predictions give the range. No assumption on the distribution of errors is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.operators import market, model
from listinglake.operators.clean import UNKNOWN_ID
from listinglake.operators.joins import materialize

INTERVALS = ("id string, split string, actual_price double, predicted_price double, low_price double, "
             "high_price double")
# Predictions are put in bands of at least this many held-out rows, and no more bands than this.
BAND_ROWS, MOST_BANDS = 500, 10
# A range may leave its missing share below or above; these steps between are tried.
CUTS = 5
FOREST = {"num_trees": 40, "max_depth": 8}


def unpriced_listings(silver: DataFrame, features: DataFrame) -> DataFrame:
    """The model's inputs of known listings that state no price above 0 and have no feature row."""
    known = silver.where(F.col("id").isNotNull() & (F.col("id") != F.lit(UNKNOWN_ID)))
    priced = known.where("price > 0").select("id").union(features.select("id")).distinct()
    columns = [*market.FEATURE_SOURCES, "data_quality_score", "processed_at"]
    return market.derived_measures(market.best_per_id(known.join(priced, "id", "left_anti"), columns))


def price_bands(held_out: DataFrame, coverage: float) -> DataFrame:
    """The shortest range of prices per ``_band`` that holds ``coverage`` of the held-out rows."""
    missing = 1 - coverage
    lows = [missing * step / CUTS for step in range(CUTS + 1)]
    cut = F.percentile_approx("actual_price", lows + [low + coverage for low in lows], 10_000)
    ranges = F.transform(F.sequence(F.lit(0), F.lit(CUTS)), lambda i: F.struct(
        (F.get("_cut", i + CUTS + 1) - F.get("_cut", i)).alias("width"), F.get("_cut", i).alias("low_price"),
        F.get("_cut", i + CUTS + 1).alias("high_price")))
    return held_out.groupBy("_band").agg(cut.alias("_cut")).select("_band", F.array_min(ranges).alias("_range")).select(
        "_band", "_range.low_price", "_range.high_price")


def price_intervals(features: DataFrame, silver: DataFrame, coverage: float = 0.9,
                    min_rows: int = model.MIN_TRAINING_ROWS, **forest) -> DataFrame | None:
    """Estimates and ranges for the test rows and for listings without a price.

    Half of the train rows teach the forest and the other half, chosen by a
    hash of the id, measures its errors. The test rows' prices are used for
    neither, so they show whether the ranges hold. None with fewer than
    ``min_rows`` training rows.
    """
    rows = model.training_set(features)
    if rows.count() < min_rows:
        return None
    codes = model.fit_label_codes(rows)
    split = model.split_train_test(model.code_labels(rows, codes))
    held_out = F.pmod(F.xxhash64(F.lit("held out"), F.col("id")), F.lit(2)) == 1
    split = split.withColumn("split", F.when((F.col("split") == "train") & held_out, F.lit("held out"))
                             .otherwise(F.col("split"))).persist()
    taught = split.where(F.col("split") == "train")
    fitted = model.train_price_model(taught, **(FOREST | {"partitions": model.training_partitions(taught.count())} | forest))
    unpriced = model.code_labels(unpriced_listings(silver, features), codes).withColumns(
        {"split": F.lit("unpriced"), "price": F.lit(None).cast("double")})
    asked = split.where(F.col("split") != "train").unionByName(unpriced, allowMissingColumns=True)
    scored = materialize(model.predict_prices(fitted, asked))
    split.unpersist()

    measured = scored.where(F.col("split") == "held out")
    bands = max(1, min(MOST_BANDS, measured.count() // BAND_ROWS))
    limits = measured.select(F.percentile_approx("predicted_price", [i / bands for i in range(1, bands)] or [1.0], 10_000)).first()[0]
    band = F.size(F.filter(F.array(*map(F.lit, limits if bands > 1 else [])).cast("array<double>"),
                           lambda limit: limit < F.col("predicted_price")))
    # One row per band, at most MOST_BANDS.
    ranges = F.broadcast(price_bands(measured.withColumn("_band", band), coverage))
    return scored.where(F.col("split") != "held out").withColumn("_band", band).join(ranges, "_band", "left").select(
        "id", "split", "actual_price", "predicted_price", "low_price", "high_price")
