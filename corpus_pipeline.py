"""From raw documents to training tokens: the stages of the corpus pipeline.

Every stage reads all documents that its predecessor kept and returns them
with the columns of the documents table; the last returns their tokens.
``run`` stores each stage's result in the shared folder before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglake.llm import bpe_codec, near_duplicates, phrase_index, quality_rules, secret_scan
from listinglake.llm.row_keys import one_of_each, repeated_keys, row_key, without_rows
from listinglake.llm.table_queries import vocabulary
from listinglake.session import new_work_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the fixed limits or the learned quality rules reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return without_rows(docs, quality_rules.quality_verdicts(docs, labels).where("not kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one of repeated rows."""
    groups = near_duplicates.duplicate_groups(docs)
    kept = without_rows(docs, groups.where("not stays"))
    rows = kept.select(row_key().alias("key"), F.struct("*").alias("row"))
    return one_of_each(rows, repeated_keys(groups.where("stays"))).select("row.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a full window of a benchmark passage.

    Items shorter than a window can be common words, which clean documents hold too.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    passages = benchmark.where(phrase_index.word_count("text") >= phrase_index.WINDOW_WORDS)
    return without_rows(docs, phrase_index.contamination(docs, passages).where("contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts, and bring ``n_chars`` up to date."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    clean = secret_scan.redact_secrets(docs.select("doc_id", "text", others))
    changed = {"text": F.col("text"), "n_chars": F.coalesce(F.length("text").cast("long"), F.col("others")["n_chars"])}
    return clean.select(*[(changed[c] if c in changed else F.col("others")[c]).alias(c) for c in docs.columns])


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; each document keeps its id, language and source."""
    encoded = bpe_codec.encode_column(docs.select("doc_id", "lang", "source", "text"), vocabulary("word_bpe_49k.json"))
    return encoded.drop("text").withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the tokens of what is left."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        result = stage(spark, docs, sf_dir)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
