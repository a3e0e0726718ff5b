"""The market summary as stored state that new silver rows are added to.

A load's rows are reduced to sums, limits and a quantile sketch per group,
which are merged into what earlier loads left. Earlier rows are never read
again, and a run costs as much as its own rows and the number of groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglake.operators.market import MARKET_KEYS, group_key, price_per_sqm
from listinglake.schemas import MARKET_STATE_TABLE
from listinglake.sources.tables import LayerStore

MEASURES = ["price", "per_sqm", "area", "bedrooms"]
# Size of the sketches: the rank of a median is off by about 0.3% of its group, at most by 1%.
SKETCH_SIZE = 1000


def summarize_load(gated: DataFrame) -> DataFrame:
    """What a load's gated rows add to each group: sums and numbers of known values, limits, a price sketch."""
    rows = gated.select(*map(group_key, MARKET_KEYS), F.col("price").cast("double").alias("price"), "area", "bedrooms",
                        price_per_sqm(F.col("price"), F.col("area")).alias("per_sqm"))
    return rows.groupBy(*MARKET_KEYS).agg(
        *[F.sum(m).cast("double").alias(f"sum_{m}") for m in MEASURES],
        *[F.count(m).alias(f"known_{m}") for m in MEASURES],
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.kll_sketch_agg_double("price", SKETCH_SIZE).alias("prices"), F.lit(None).cast("string").alias("load"))


def merge_states(states: DataFrame) -> DataFrame:
    """One row per group from the rows of several states."""
    return states.groupBy(*MARKET_KEYS).agg(
        *[F.sum(f"sum_{m}").alias(f"sum_{m}") for m in MEASURES],
        *[F.sum(f"known_{m}").alias(f"known_{m}") for m in MEASURES],
        F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"),
        F.kll_merge_agg_double("prices", SKETCH_SIZE).alias("prices"), F.lit(None).cast("string").alias("load"))


def add_load(store: LayerStore, gated: DataFrame, load: str) -> bool:
    """Add the gated rows of one load to the stored state; False if that load was added before.

    The state lists its loads in rows of their own and is replaced as a
    whole, so a run that fails changes nothing and can be repeated. Loads may
    come in any order; a row that two of them hold counts twice.
    """
    state = store.read(MARKET_STATE_TABLE)
    if not state.where(F.col("load") == load).isEmpty():
        return False
    groups = merge_states(state.where(F.col("load").isNull()).unionByName(summarize_load(gated)))
    loads = state.where(F.col("load").isNotNull()).select("load").union(state.sparkSession.sql("SELECT :load", {"load": load}))
    store.rewrite(MARKET_STATE_TABLE, groups.unionByName(loads, allowMissingColumns=True))
    return True


def stored_summary(store: LayerStore) -> DataFrame:
    """The market summary over the rows of all loads; only the median is approximate."""
    def mean(measure: str) -> Column:
        return F.try_divide(F.col(f"sum_{measure}"), F.col(f"known_{measure}"))

    return store.read(MARKET_STATE_TABLE).where(F.col("load").isNull()).select(
        *MARKET_KEYS, mean("price").alias("avg_price"),
        F.kll_sketch_get_quantile_double("prices", F.lit(0.5)).alias("median_price"), "min_price", "max_price",
        mean("per_sqm").alias("avg_price_per_sqm"), F.col("known_price").alias("total_listings"),
        mean("area").alias("avg_area"), mean("bedrooms").alias("avg_bedrooms"))
