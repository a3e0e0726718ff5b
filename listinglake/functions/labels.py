"""Category labels, stable identifiers and run timestamps as columns."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price bands, cheapest first, cut at the global price quartiles.
PRICE_CATEGORIES = ["Budget", "Standard", "Premium", "Luxury"]
# Area bands in m², smallest first, and their exclusive upper bounds.
AREA_CATEGORIES = [("Small", 50), ("Medium", 100), ("Large", 200)]
LARGEST_AREA_CATEGORY = "Very Large"
# Quality bands of the silver score, best first, with their lower bounds.
QUALITY_BUCKETS = [("Excellent (0.8-1.0)", 0.8), ("Good (0.6-0.8)", 0.6), ("Fair (0.4-0.6)", 0.4)]
LOWEST_QUALITY_BUCKET = "Poor (0-0.4)"


def price_category(price: Column, p25: Column, p50: Column, p75: Column) -> Column:
    """Budget / Standard / Premium / Luxury; a price on a quartile takes the lower band."""
    budget, standard, premium, luxury = (F.lit(c) for c in PRICE_CATEGORIES)
    return (F.when(price <= p25, budget).when(price <= p50, standard)
            .when(price <= p75, premium).otherwise(luxury))


def is_high_value(price: Column, p75: Column) -> Column:
    """Above the upper quartile; never NULL."""
    return F.coalesce(price > p75, F.lit(False))


def area_category(area: Column) -> Column:
    """Small < 50 <= Medium < 100 <= Large < 200 <= Very Large; NULL is Very Large."""
    result = F.lit(LARGEST_AREA_CATEGORY)
    for label, bound in reversed(AREA_CATEGORIES):
        result = F.when(area < bound, F.lit(label)).otherwise(result)
    return result


def quality_bucket(score: Column) -> Column:
    """Quality band of a silver score; a NULL score is Poor."""
    result = F.lit(LOWEST_QUALITY_BUCKET)
    for label, bound in reversed(QUALITY_BUCKETS):
        result = F.when(score >= bound, F.lit(label)).otherwise(result)
    return result


def ordinal(column: Column, labels: list[str]) -> Column:
    """Position of ``column`` in ``labels``; unknown values and NULL sort last."""
    result = F.lit(len(labels))
    for position, label in reversed(list(enumerate(labels))):
        result = F.when(column == label, F.lit(position)).otherwise(result)
    return result


def stable_id(*parts: Column) -> Column:
    """32 hex characters derived from the parts, equal on every run."""
    return F.md5(F.concat_ws("\u0001", *[F.coalesce(p.cast("string"), F.lit("\u0000")) for p in parts]))


def run_timestamp(run_ts: _dt.datetime | None = None) -> Column:
    """One zone-less timestamp literal for a whole run (UTC now by default)."""
    if run_ts is None:
        run_ts = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    return F.lit(run_ts.isoformat(sep=" ")).cast("timestamp_ntz")


def now_utc() -> _dt.datetime:
    """The current UTC time without zone, to share across a run's writes."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
