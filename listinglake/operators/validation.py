"""Counts of stored rows that break their table's rules.

Every layer table has a key, most follow from the table before them, and
cleaned listings have quality criteria. Each table is read once for its key and
criteria: rows are counted per key first, combined in every task, so that a
key repeated millions of times is one row per task.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _not_positive(name: str) -> Column:
    value = F.col(name)
    return ~F.coalesce((value > 0) & ~F.isnan(value), F.lit(False))


def _blank(name: str) -> Column:
    return F.coalesce(F.col(name) == "", F.lit(True))


@dataclass
class Rules:
    """A table's key, the table whose ids its ``link`` must occur in, and conditions that failing rows meet."""

    key: list[str]
    before: str | None = None
    link: str = "id"
    failing: dict[str, Column] = field(default_factory=dict)


def layer_rules() -> dict[str, Rules]:
    return {
        "silver_listings": Rules(["id"], "bronze_listings", failing={
            "price": _not_positive("price"), "area": _not_positive("area"), "bedrooms": F.col("bedrooms").isNull(),
            "location": _blank("location"), "city": _blank("city")}),
        "gold_features": Rules(["id"], "silver_listings"),
        "gold_market": Rules(["city", "district", "property_type"]),
        "gold_trends": Rules(["city", "year_month"]),
        "prediction_log": Rules(["id", "model_version"], "gold_features"),
        "alert_log": Rules(["alert_id"], "gold_features", link="property_id"),
        "model_registry": Rules(["model_id"]),
    }


def check_rows(name: str, rows: DataFrame, rules: Rules) -> DataFrame:
    """``table_name, check_name, rows_checked, rows_failed`` of the key and the criteria of one table."""
    per_key = rows.groupBy(*rules.key).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(c).alias(f"_failed_{n}") for n, c in rules.failing.items()])
    missing = reduce(Column.__or__, (F.col(k).isNull() for k in rules.key))
    failed = {"key_missing": F.sum(F.when(missing, F.col("_rows"))),
              "key_repeated": F.sum(F.when(~missing & (F.col("_rows") > 1), F.col("_rows"))),
              **{n: F.sum(f"_failed_{n}") for n in rules.failing}}
    checks = F.array(*[F.struct(F.lit(n).alias("check_name"), F.coalesce(c, F.lit(0)).alias("rows_failed"))
                       for n, c in failed.items()])
    totals = per_key.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows_checked"), checks.alias("_checks"))
    return totals.select(F.lit(name).alias("table_name"), "rows_checked", F.explode("_checks").alias("_c")).select(
        "table_name", "_c.check_name", "rows_checked", "_c.rows_failed")


def check_origin(name: str, rows: DataFrame, before: DataFrame, rules: Rules) -> DataFrame:
    """How many rows have an id that the table before them lacks."""
    known = before.select(F.col("id").alias("_id")).distinct().withColumn("_known", F.lit(True))
    per_id = rows.groupBy(F.col(rules.link).alias("_id")).agg(F.count(F.lit(1)).alias("_rows")).join(known, "_id", "left")
    lost = F.when(F.col("_id").isNotNull() & F.col("_known").isNull(), F.col("_rows"))
    return per_id.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows_checked"),
                      F.coalesce(F.sum(lost), F.lit(0)).alias("rows_failed")).select(
        F.lit(name).alias("table_name"), F.lit("not_upstream").alias("check_name"), "rows_checked", "rows_failed")


def validate_layers(tables: dict[str, DataFrame], rules: dict[str, Rules] | None = None) -> DataFrame:
    """One row per table and check, also where no row fails.

    Checks: ``key_missing`` (a key column is NULL), ``key_repeated`` (all rows
    that share a whole key), ``not_upstream`` (the id is not in the table
    before) and the table's own criteria.
    """
    found = []
    for name, rule in (rules or layer_rules()).items():
        found.append(check_rows(name, tables[name], rule))
        if rule.before:
            found.append(check_origin(name, tables[name], tables[rule.before], rule))
    return reduce(DataFrame.unionByName, found)
