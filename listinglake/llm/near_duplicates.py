"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

Documents that share a band of their signatures are candidates. Inside a
band's bucket, signatures are compared a batch of hashes at a time; a pair is
dropped as soon as the posterior probability that it is similar enough falls
below a chosen miss probability. What survives is confirmed on the full
shingle sets. A bucket passes on only links that join groups not yet joined
there, so its output grows with its members and not with their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.llm.arrow_rows import text_parts, texts_of
from listinglake.llm.row_keys import one_of_each, repeated_keys, row_key
from listinglake.llm.shingles import HASHES, band_keys, shingle_sets, signature
from listinglake.llm.word_arrays import SLICE_CHARS
from listinglake.operators.components import connected_components
from listinglake.operators.joins import join_small, materialize

SIMILARITY_PERCENT = 75
MISS_PROBABILITY = 1e-6
HASH_BATCH = 32
# Most members of a bucket that are compared in one group; larger buckets are cut into blocks.
BLOCK_MEMBERS = 2048


@lru_cache(maxsize=4)
def least_matches(percent: int, miss: float) -> list[int]:
    """After each batch of hashes, the fewest matches with which a pair stays a candidate.

    With a uniform prior, ``m`` matches of ``n`` hashes leave the similarity
    a beta distribution, whose upper tail is a binomial sum.
    """
    t = percent / 100
    bounds = []
    for n in range(HASH_BATCH, HASHES + 1, HASH_BATCH):
        tail = np.cumsum([comb(n + 1, k) * t**k * (1 - t) ** (n + 1 - k) for k in range(n + 1)])
        bounds.append(int(np.searchsorted(tail, miss)))
    return bounds


def sketch(documents: DataFrame) -> DataFrame:
    """Per document: a digest of its shingle set, the set's size and its band keys.

    A text without words has no bands.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch, "text", SLICE_CHARS):
                sets = list(shingle_sets(texts_of(part, "text")))
                with np.errstate(over="ignore"):
                    digests = np.array([np.bitwise_xor.reduce(s * s) + s.sum() for s in sets], np.uint64).view(np.int64)
                keys = band_keys(np.array([signature(s) for s in sets]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_hash"), pa.array(digests),
                     pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([k if len(s) else [] for k, s in zip(keys, sets)], pa.list_(pa.int64()))],
                    ["doc_id", "text_hash", "node", "n_shingles", "bands"])

    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return rows.mapInArrow(run, "doc_id long, text_hash long, node long, n_shingles long, bands array<long>")


def link_bucket(nodes: np.ndarray, sets: list[np.ndarray], signatures: np.ndarray,
                percent: int, miss: float, left: int | None = None) -> list[tuple[int, int]]:
    """Confirmed links that connect similar members of one bucket.

    With ``left``, only the first ``left`` members are compared with the rest.
    """
    bounds, group, links = least_matches(percent, miss), np.arange(len(nodes)), []
    for i in range(len(nodes) if left is None else left):
        others = np.arange(i + 1 if left is None else left, len(nodes))
        others = others[group[others] != group[i]]
        matches = np.zeros(len(others), np.int64)
        for k, bound in enumerate(bounds):
            if not len(others):
                break
            span = slice(k * HASH_BATCH, (k + 1) * HASH_BATCH)
            matches += (signatures[others, span] == signatures[i, span]).sum(axis=1)
            stay = matches >= bound
            others, matches = others[stay], matches[stay]
        for j in others[np.argsort(-matches, kind="stable")].tolist():
            if group[i] == group[j]:
                continue
            a, b = sets[i], sets[j]
            if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
                continue
            common = len(a) + len(b) - len(np.union1d(a, b))
            if 100 * common >= percent * (len(a) + len(b) - common):
                links.append((int(nodes[i]), int(nodes[j])))
                group[group == group[j]] = group[i]
    return links


def _compare(members: DataFrame, percent: int, miss: float) -> DataFrame:
    """Links within groups of members; ``side`` 0 is compared with side 1, or all with all where it is null."""

    def finish(rows: list[tuple]) -> list[tuple[int, int]]:
        sides = sorted({(r[2] is not None and r[2], r[1]): r for r in rows}.values(), key=lambda r: (r[2] or 0, r[1]))
        left = None if sides[0][2] is None else sum(r[2] == 0 for r in sides)
        return link_bucket(np.array([r[1] for r in sides]), [r[3] for r in sides], np.array([r[4] for r in sides]),
                           percent, miss, left) if len(sides) > 1 else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, links = [], []
        for batch in (part for whole in batches for part in text_parts(whole, "text", SLICE_CHARS)):
            groups, nodes, sides = (batch.column(c).to_pylist() for c in ("group", "node", "side"))
            for at, shingles in enumerate(shingle_sets(texts_of(batch, "text"))):
                if rows and rows[0][0] != groups[at]:
                    links += finish(rows)
                    rows = []
                rows.append((groups[at], nodes[at], sides[at], shingles, signature(shingles)))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])
            links = []
        if rows:
            links = finish(rows)
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return members.repartition("group").sortWithinPartitions("group").mapInArrow(run, "a long, b long")


def _with_texts(documents: DataFrame, members: DataFrame) -> DataFrame:
    """Attach each member's text, found by the key of its row."""
    return join_small(documents, members.withColumnRenamed("row", "key"), "key").select("group", "node", "side", "text")


def similar_links(documents: DataFrame, sketches: DataFrame, percent: int = SIMILARITY_PERCENT,
                  miss: float = MISS_PROBABILITY, block: int = BLOCK_MEMBERS) -> DataFrame:
    """Links between different shingle sets that connect all similar ones.

    Documents with equal sets are one node. Buckets with equal members are
    compared once. A bucket of more than ``block`` members is cut into
    blocks; blocks are linked inside first, and then members outside the
    bucket's main component are compared with all its other blocks. Rows that
    repeat id and text send their text once.
    """
    row = F.xxhash64("doc_id", "text_hash").alias("key")
    texts = one_of_each(documents.select(row_key().alias("key"), "text"), repeated_keys(sketches.select(row)))
    nodes = sketches.where("n_shingles > 0").groupBy("node").agg(
        F.min(F.xxhash64("doc_id", "text_hash")).alias("row"), F.first("bands").alias("bands"))
    members = nodes.select("node", "row", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("digest")).where("size > 1")
    chosen = sizes.groupBy("size", "digest").agg(F.min("bucket").alias("bucket")).drop("digest")
    members = materialize(join_small(members, chosen, "bucket").withColumn(
        "block", F.when(F.col("size") > block, F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / (block // 2))))
        .otherwise(0)))
    alone = members.select("row", "node", F.xxhash64("bucket", "block").alias("group"), F.lit(None).cast("int").alias("side"))
    links = materialize(_compare(_with_texts(texts, alone), percent, miss))
    large = members.where(F.col("size") > block)
    if large.isEmpty():
        return links
    roots = connected_components(links)
    large = large.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    main = large.groupBy("bucket", "root").count().groupBy("bucket").agg(F.max_by("root", "count").alias("main"))
    large = large.join(main, "bucket").withColumn("blocks", F.ceil(F.col("size") / (block // 2)))
    others = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    outside = large.where("root <> main").select("row", "node", "bucket", F.col("block").alias("from"),
                                                 F.explode(others).alias("to"), F.lit(0).alias("side"))
    facing = outside.select("bucket", "from", "to").distinct()
    inside = large.select("row", "node", "bucket", F.col("block").alias("to")).join(facing, ["bucket", "to"]).select(
        "row", "node", "bucket", "from", "to", F.lit(1).alias("side"))
    pairs = outside.unionByName(inside).where(F.col("from") != F.col("to")).select(
        "row", "node", F.xxhash64("bucket", "from", "to").alias("group"), "side")
    return links.union(_compare(_with_texts(texts, pairs), percent, miss))


def duplicate_groups(documents: DataFrame, percent: int = SIMILARITY_PERCENT, miss: float = MISS_PROBABILITY,
                     block: int = BLOCK_MEMBERS) -> DataFrame:
    """Each document's group of near-duplicates.

    Texts are linked when their sets of five-word shingles have a Jaccard
    similarity of at least ``percent``; a group is everything reachable over
    links. ``component_id`` is its smallest ``doc_id`` and ``kept`` marks the
    document that has it. Texts without words are linked with nothing. A
    null ``doc_id`` is never kept unless its whole group has none.
    Every input row gives a row with its ``key``; ``stays`` marks one key per
    group, also where ids are missing.
    """
    sketches = materialize(sketch(documents))
    roots = connected_components(similar_links(documents, sketches, percent, miss, block))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("doc_id", "text_hash").alias("key")))
    classes = sketches.where("n_shingles > 0").groupBy("node").agg(first.alias("least"), F.count("*").alias("size"))
    classes = classes.join(roots, "node", "left").where("size > 1 or root is not null").withColumn(
        "root", F.coalesce("root", "node"))
    least = classes.groupBy("root").agg(F.min("least").alias("least"))
    members = classes.select("node", "root").join(least, "root").select(
        "node", F.col("least.doc_id").alias("component_id"), F.col("least.key").alias("keeper"))
    key = F.xxhash64("doc_id", "text_hash")
    return join_small(sketches.drop("bands").withColumn("node", F.when(F.col("n_shingles") > 0, F.col("node"))),
                      members, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("component_id", "doc_id")).alias("kept"), key.alias("key"),
        (key == F.coalesce("keeper", key)).alias("stays"))
