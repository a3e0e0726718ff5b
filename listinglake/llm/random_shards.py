"""A seeded random order of all documents, written as shards of equal row counts.

The shuffle takes two passes. The first scatters records evenly into buckets
that fit in a task's memory, by a seeded hash. The second puts each bucket in
a random order by Fisher-Yates and writes it. Buckets follow one another, so
every document has a place in one overall order, which is cut into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from listinglake.llm.row_keys import one_of_each, repeated_keys, row_key
from listinglake.operators.joins import join_small
from listinglake.session import new_work_folder

SHARDS, SEED = 8, 17
BUCKET_BYTES = 16_000_000
MOST_TASKS = 10_000
SCHEMA = "doc_id long, text string, size long, slot long, shard int"


def write_random_shards(documents: DataFrame, folder: str, shards: int = SHARDS, seed: int = SEED,
                        bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write ``doc_id``, ``text``, ``size`` and ``slot`` of all documents to ``folder/shard=k``.

    ``size`` is the text's bytes plus one, also for a null text. Slots run
    from 0 in each shard, and shards differ by one row at most. Repeated
    rows are kept. The same rows and seed give the same shards.
    """
    rows = documents.select(
        row_key().alias("key"), "doc_id", "text", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"))
    total, n_bytes = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    buckets = 1 + n_bytes // bucket_bytes
    repeated = repeated_keys(rows.select("key"))
    if repeated.isEmpty():
        rows = rows.withColumn("copy", F.lit(0).cast("long"))
    else:
        # Copies get numbers of their own, which scatter them like other rows.
        copies = join_small(one_of_each(rows, repeated), repeated, "key", "left")
        rows = copies.withColumn("copy", F.explode(F.sequence(F.lit(1), F.coalesce("n", F.lit(1))))).drop("n")
    order = F.xxhash64(F.lit(seed), "key", "copy")
    rows = rows.withColumn("order", order).withColumn("bucket", F.pmod("order", F.lit(buckets))).drop("key", "copy")
    before = W.orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    firsts = rows.groupBy("bucket").count().select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    # A task draws its random numbers in the order of its buckets, so that the same rows are always dealt alike.
    filled = rows.repartition(min(buckets, MOST_TASKS), "bucket").groupBy("bucket").agg(
        F.sort_array(F.collect_list(F.struct("order", "doc_id", "text", "size"))).alias("records")).sortWithinPartitions(
        "bucket").withColumn("records", F.shuffle("records", seed))
    placed = join_small(filled, firsts, "bucket").select(
        "first", F.posexplode("records").alias("at", "record"))
    place = F.col("first") + F.col("at")
    shard = F.floor(place * shards / F.lit(max(total, 1)).cast("decimal(20,0)")).cast("int")
    (placed.select("record.doc_id", "record.text", "record.size", place.alias("place"), shard.alias("shard"))
     .select("doc_id", "text", "size",
             (F.col("place") - F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")).alias("slot"), "shard")
     .write.partitionBy("shard").parquet(folder))


def read_random_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All shards, with ``shard`` from the folder names."""
    return spark.read.schema(SCHEMA).parquet(folder)


def shard_report(documents: DataFrame) -> DataFrame:
    """Shuffle the documents into shards in the shared folder and report what the shards hold."""
    spark = documents.sparkSession
    folder = new_work_folder(spark, "random-shards")
    write_random_shards(documents, folder)
    return read_random_shards(spark, folder).select(
        "doc_id", "size", F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
