"""Silver -> gold: listing features, price quartiles, market summaries, trends.

Skew: cities are heavily skewed (the two largest hold about two thirds of
all rows) and one re-posted listing id can hold a large share of rows.
Every grouping here is an aggregate with a map-side partial step, so a hot
key is pre-combined in each task before the shuffle; nothing collects a
whole group into one task. The global quartiles are one scalar subquery
whose value is reused by every row, not a join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglake.functions.labels import area_category, is_high_value, price_category, run_timestamp
from listinglake.operators.clean import listing_id, quality_gate
from listinglake.operators.percentiles import repeated_value_percentiles
from listinglake.schemas import SILVER_COLUMNS

UNKNOWN = "Unknown"
# Quartile fallbacks (VND) used when there is no gated price or a quartile is 0.
QUARTILE_FALLBACKS = (1e9, 3e9, 7e9)
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
MARKET_KEYS = ["city", "district", "property_type"]
# Silver columns that listing features are made from.
FEATURE_SOURCES = ["id", "price", "area", "bedrooms", "bathrooms", "city", "district", "latitude", "longitude"]


def best_per_id(gated: DataFrame, columns: list[str] = SILVER_COLUMNS) -> DataFrame:
    """Each id's single best row: highest score, then latest ``processed_at``.

    A NULL id reads as ``unknown``. Remaining ties are broken by the other
    ``columns`` so the choice is total and repeatable; columns not asked for
    are never read. Implemented as a ``max``
    over a struct, which is combined map-side, so an id repeated millions
    of times never lands whole in one task.
    """
    order = ["data_quality_score", "processed_at"]
    ranked = F.struct(*order, *[c for c in columns if c not in ("id", *order)])
    best = (gated.withColumn("id", listing_id(F.col("id")))
            .groupBy("id").agg(F.max(ranked).alias("_best")))
    return best.select(*[F.col(c if c == "id" else f"_best.{c}").alias(c) for c in columns])


def price_quartiles(gated: DataFrame, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """One row ``p25, p50, p75`` of the gated prices, repeats counted.

    ``exact`` gives interpolated percentiles. Otherwise ``percentile_approx`` with relative rank error ``1/accuracy``.
    A NULL or zero quartile falls back to 1e9, 3e9 and 7e9.
    """
    if exact:
        found = repeated_value_percentiles(gated, [], F.col("price"), QUARTILES)
    else:
        values = gated.agg(F.percentile_approx(F.col("price"), list(QUARTILES.values()), accuracy).alias("_q"))
        found = values.select(*[F.col("_q")[i].alias(name) for i, name in enumerate(QUARTILES)])
    return found.select(*[F.coalesce(F.nullif(F.col(name), F.lit(0.0)), F.lit(fallback)).alias(name)
                          for name, fallback in zip(QUARTILES, QUARTILE_FALLBACKS)])


def quartile_columns(quartiles: DataFrame) -> tuple[Column, Column, Column]:
    """The three quartiles as fields of one scalar subquery, usable on any row.

    The subquery runs once per query and its value is inlined into every
    row's expression, so no join (and no shuffle of the rows) is needed.
    """
    scalar = quartiles.select(F.struct("p25", "p50", "p75")).scalar()
    return scalar["p25"], scalar["p50"], scalar["p75"]


def attach_quartiles(gated: DataFrame, quartiles: DataFrame | None = None) -> DataFrame:
    """Every gated row with the global quartiles; rows are neither added nor dropped."""
    quartiles = quartiles if quartiles is not None else price_quartiles(gated)
    p25, p50, p75 = quartile_columns(quartiles)
    return gated.select("id", "price", p25.alias("p25"), p50.alias("p50"), p75.alias("p75"))


def derived_measures(df: DataFrame) -> DataFrame:
    """Add ``price_per_sqm`` (price / area when area > 0) and ``rooms_total``."""
    return df.withColumns({
        "price_per_sqm": price_per_sqm(F.col("price"), F.col("area")),
        "rooms_total": F.coalesce(F.col("bedrooms"), F.lit(0)) + F.coalesce(F.col("bathrooms"), F.lit(0)),
    })


def price_per_sqm(price: Column, area: Column) -> Column:
    return F.when(area > 0, F.try_divide(price, area))


def categorize_prices(gated: DataFrame, quartiles: DataFrame | None = None) -> DataFrame:
    """Price band and high-value flag of each gated row by the global quartiles."""
    quartiles = quartiles if quartiles is not None else price_quartiles(gated)
    p25, p50, p75 = quartile_columns(quartiles)
    return gated.select("id", "price", price_category(F.col("price"), p25, p50, p75).alias("price_category"),
                        is_high_value(F.col("price"), p75).alias("is_high_value"))


def categorize_areas(df: DataFrame) -> DataFrame:
    return df.select("id", "area", area_category(F.col("area")).alias("area_category"))


def listing_features(silver: DataFrame, min_score: float = 0.6, run_ts: _dt.datetime | None = None,
                     exact_quartiles: bool = True) -> DataFrame:
    """One feature row per listing id from the gated silver rows.

    Quartiles come from all gated rows (repeats counted); the row of each
    id is its best row. ``processed_at`` is the run time.
    """
    gated = quality_gate(silver, min_score)
    p25, p50, p75 = quartile_columns(price_quartiles(gated, exact=exact_quartiles))
    best = derived_measures(best_per_id(gated, FEATURE_SOURCES))
    price = F.col("price")
    return best.select(
        "id", "price", "price_per_sqm", "area", "bedrooms", "bathrooms", "rooms_total",
        "city", "district", "latitude", "longitude",
        is_high_value(price, p75).alias("is_high_value"),
        price_category(price, p25, p50, p75).alias("price_category"),
        area_category(F.col("area")).alias("area_category"),
        run_timestamp(run_ts).alias("processed_at"),
    )


def group_key(name: str) -> Column:
    """A grouping column with NULL as ``Unknown``."""
    return F.coalesce(F.col(name), F.lit(UNKNOWN)).alias(name)


def market_analytics(gated: DataFrame) -> DataFrame:
    """Per city, district and property type (NULL as ``Unknown``): price summary.

    The median is the exact interpolated 50th percentile. One scan of the rows
    feeds it and all other measures.
    """
    keyed = gated.select(*map(group_key, MARKET_KEYS), "price", "area", "bedrooms",
                         price_per_sqm(F.col("price"), F.col("area")).alias("per_sqm"))
    measures = ["price", "per_sqm", "area", "bedrooms"]
    found = repeated_value_percentiles(
        keyed, MARKET_KEYS, F.col("price"), {"min_price": 0.0, "median_price": 0.5, "max_price": 1.0},
        {f"sum_{m}": F.col(m) for m in measures} | {f"known_{m}": F.col(m).isNotNull().cast("long") for m in measures})

    def mean(measure: str) -> Column:
        return F.try_divide(F.col(f"sum_{measure}"), F.col(f"known_{measure}"))

    return found.select(*MARKET_KEYS, mean("price").alias("avg_price"), "median_price", "min_price", "max_price",
                        mean("per_sqm").alias("avg_price_per_sqm"), F.col("known_price").alias("total_listings"),
                        mean("area").alias("avg_area"), mean("bedrooms").alias("avg_bedrooms"))


def approx_market_medians(gated: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median price per market group, rank error about ``1/accuracy``."""
    return (gated.groupBy(*map(group_key, MARKET_KEYS))
            .agg(F.count(F.lit(1)).alias("total_listings"),
                 F.percentile_approx(F.col("price"), 0.5, accuracy).alias("median_price")))


def price_trends(gated: DataFrame) -> DataFrame:
    """Monthly mean price, mean price per m² and count per city, over dated rows."""
    per_sqm = price_per_sqm(F.col("price"), F.col("area"))
    return (gated.where(F.col("posted_date").isNotNull())
            .groupBy(group_key("city"), F.date_format("posted_date", "yyyy-MM").alias("year_month"))
            .agg(F.avg("price").alias("avg_price"),
                 F.avg(per_sqm).alias("avg_price_per_sqm"),
                 F.count(F.lit(1)).alias("listing_count")))
