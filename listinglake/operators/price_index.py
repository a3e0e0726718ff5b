"""A monthly price index from listings that were posted again.

Average prices move when other kinds of property are offered. Comparing every
listing with itself leaves only the movement of prices.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listinglake.operators.versions import LANDING_ORDER, landings, stated_prices

# A price that changes by more than this factor is taken as misstated.
LARGEST_CHANGE = 2.0
INDEX_SCHEMA = "year_month string, pairs long, index_value double"


def repeat_prices(bronze: DataFrame, largest_change: float = LARGEST_CHANGE) -> DataFrame:
    """Price changes between successive months of one listing, summed per pair of months.

    A listing's price in a month is the last one above 0 that it states
    there. Returns ``earlier``, ``later``, ``pairs`` and ``log_change``, the sum of the
    changes' logarithms.
    """
    stated = landings(stated_prices(bronze), ["price"]).where("price > 0")
    monthly = stated.groupBy("id", F.date_format("landed_at", "yyyy-MM").alias("later")).agg(
        F.max_by("price", F.struct(*LANDING_ORDER)).alias("price"))
    # A listing has one row per month here, so a hot one is no heavier than others.
    by_month = Window.partitionBy("id").orderBy("later")
    before = F.lag("price").over(by_month)
    pairs = monthly.select(F.lag("later").over(by_month).alias("earlier"), "later", "price", before.alias("before"))
    kept = pairs.where((F.col("price") <= largest_change * F.col("before")) & (F.col("before") <= largest_change * F.col("price")))
    return kept.groupBy("earlier", "later").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum(F.ln(F.col("price") / F.col("before"))).alias("log_change"))


def solve_index(changes: list[tuple[str, str, int, float]]) -> list[tuple[str, int, float | None]]:
    """The least-squares index of each month, 100 for the earliest; None where no chain of changes leads there."""
    months = sorted({m for earlier, later, *_ in changes for m in (earlier, later)})
    place = {m: k for k, m in enumerate(months)}
    normal, right, pairs = np.zeros((len(months), len(months))), np.zeros(len(months)), [0] * len(months)
    for earlier, later, n, change in changes:
        a, b = place[earlier], place[later]
        normal[[a, b], [a, b]] += n
        normal[[a, b], [b, a]] -= n
        right[a] -= change
        right[b] += change
        pairs[a], pairs[b] = pairs[a] + n, pairs[b] + n
    reached, new = set(), {0} if months else set()
    while new:
        reached |= new
        new = {int(j) for i in new for j in np.flatnonzero(normal[i])} - reached
    free = sorted(reached - {0})
    levels = {0: 0.0} | dict(zip(free, np.linalg.solve(normal[np.ix_(free, free)], right[free]).tolist() if free else []))
    return [(m, pairs[k], float(100 * np.exp(levels[k])) if k in reached else None) for k, m in enumerate(months)]


def repeat_price_index(bronze: DataFrame) -> DataFrame:
    """``year_month, pairs, index_value``: how prices moved, measured on re-posted listings alone.

    All listings are reduced to one row per pair of months, which are the
    equations of a least-squares fit; only those rows reach the driver, some
    thousands for decades of data.
    """
    changes = [(r.earlier, r.later, r.pairs, r.log_change) for r in repeat_prices(bronze).collect()]
    return bronze.sparkSession.createDataFrame(solve_index(changes), INDEX_SCHEMA)
