"""Keys that tell documents apart where ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglake.operators.joins import join_small, materialize


def row_key() -> Column:
    """A hash of a document's id and text; only repeated rows share it."""
    return F.xxhash64("doc_id", F.xxhash64("text"))


def without_rows(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose key is not among ``keys``, with all their columns."""
    rows = documents.select(F.struct("*").alias("row"), row_key().alias("key"))
    return join_small(rows, keys.select("key").distinct(), "key", "left_anti").select("row.*")


def repeated_keys(keys: DataFrame) -> DataFrame:
    """The values of ``key`` that occur more than once, with their number ``n``."""
    return materialize(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))


def one_of_each(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """The rows with only one of those that share a ``key`` among ``repeated``.

    Copies are merged in every task first, so that millions of them fill none.
    """
    if repeated.isEmpty():
        return rows
    keys = repeated.select("key")
    merged = join_small(rows, keys, "key", "left_semi").groupBy("key").agg(F.first(F.struct("*")).alias("row"))
    return join_small(rows, keys, "key", "left_anti").union(merged.select("row.*"))
