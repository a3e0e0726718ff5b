"""The corpus operators over a folder of stored tables, each as ``fn(spark, tables_dir)``.

Token vocabularies are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from listinglake.llm import (
    bpe_codec, collocations, host_reputation, language_spans, near_duplicates, page_text, phrase_index, quality_rules,
    random_shards, secret_scan, token_alignment, token_shards, toxicity)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder of public tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token shards and report each document's tokens as read back."""
    return token_shards.token_shard_report(_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"))


def document_token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all documents, with digests of their ids and decoded texts."""
    return bpe_codec.token_digests(_table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"))


def document_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents and mark the one of each group that stays."""
    return near_duplicates.duplicate_groups(_table(spark, tables_dir, "documents")).drop("key", "stays")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find benchmark passages in the documents through a positional index of the corpus."""
    return phrase_index.contamination(_table(spark, tables_dir, "documents"),
                                      _table(spark, tables_dir, "benchmark")).drop("key")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find passwords, keys and tokens in the documents."""
    return secret_scan.secret_report(_table(spark, tables_dir, "documents"))


def shuffled_document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents in random order as shards and report what each holds."""
    return random_shards.shard_report(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the documents by fixed limits and by rules learned from the quality labels."""
    return quality_rules.quality_verdicts(_table(spark, tables_dir, "documents"),
                                          _table(spark, tables_dir, "labels")).drop("key")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by url rules and host reputation."""
    return host_reputation.judge_urls(*(_table(spark, tables_dir, t) for t in ("pages", "documents", "labels")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document."""
    return language_spans.document_languages(_table(spark, tables_dir, "documents"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return page_text.page_texts(_table(spark, tables_dir, "pages"))


def cross_tokenizer_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the tokens that a byte-level and a sentence-piece vocabulary make of every document."""
    return token_alignment.alignment_report(
        _table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the phrases of each language whose words belong together."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity by what the toxicity labels teach."""
    return toxicity.toxicity_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
