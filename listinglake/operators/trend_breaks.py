"""The months in which a city's price level shifted for good.

A city's months are cut into segments of one price level each. A cut must
explain more than the usual change from month to month would by chance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType


def segment_numbers(levels: np.ndarray) -> list[int]:
    """The segment, from 1, of each value of one series.

    The cuts make the squared deviations from the segments' means, plus
    ``2 v ln(n)`` per cut, smallest; ``v`` is half the mean squared change
    from one value to the next. Of equal sums the one with the fewest cuts
    counts, then the earliest first cut, and so on. Sums that differ by rounding only are equal.
    """
    n = len(levels)
    centred = levels - levels.mean()
    sums, squares = np.concatenate([[0.0], centred.cumsum()]), np.concatenate([[0.0], (centred ** 2).cumsum()])
    penalty = np.mean(np.diff(levels) ** 2) * np.log(n) if n > 1 else 0.0
    rounding = 1e-15 + 1e-9 * squares[-1]
    # Best division of the values from each position on: its cost, its cuts, and where its first segment ends.
    cost, cuts, ends = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n, int)
    cost[n], cuts[n] = -penalty, -1
    for start in range(n - 1, -1, -1):
        stop = np.arange(start + 1, n + 1)
        spread = squares[stop] - squares[start] - (sums[stop] - sums[start]) ** 2 / (stop - start)
        total = spread + penalty + cost[stop]
        equal = np.flatnonzero(total <= total.min() + rounding)
        chosen = equal[np.argmin(cuts[stop[equal]])]
        cost[start], cuts[start], ends[start] = total[chosen], cuts[stop[chosen]] + 1, stop[chosen]
    numbers, start = [], 0
    while start < n:
        numbers += [numbers[-1] + 1 if numbers else 1] * int(ends[start] - start)
        start = ends[start]
    return numbers


@F.pandas_udf(ArrayType(IntegerType()))
def _segments(series: pd.Series) -> pd.Series:
    return series.map(lambda levels: segment_numbers(np.asarray(levels, dtype=float)))


def trend_breaks(trends: DataFrame) -> DataFrame:
    """One row per city and segment of its monthly mean prices.

    ``price_level`` is the geometric mean of the segment's months and
    ``change`` its relative change from the segment before. Months without
    listings are skipped. A city has one value per month, so its whole
    series is a short array.
    """
    month = F.struct("year_month", F.ln("avg_price").alias("level"))
    series = trends.groupBy("city").agg(F.sort_array(F.collect_list(month)).alias("_months"))
    cut = series.withColumn("_segments", _segments("_months.level"))
    months = cut.select("city", F.explode(F.arrays_zip("_months", "_segments")).alias("_m")).select(
        "city", F.col("_m._segments").alias("segment_no"), "_m._months.*")
    levels = months.groupBy("city", "segment_no").agg(
        F.min("year_month").alias("first_month"), F.max("year_month").alias("last_month"),
        F.count(F.lit(1)).alias("months"), F.exp(F.avg("level")).alias("price_level"))
    before = F.lag("price_level").over(Window.partitionBy("city").orderBy("segment_no"))
    return levels.withColumn("change", F.col("price_level") / before - 1)
