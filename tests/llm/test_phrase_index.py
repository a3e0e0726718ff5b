"""Benchmark passages in documents against a plain search, on small made-up texts."""

import hashlib
import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from listinglake.llm import phrase_index
from listinglake.llm.arrow_rows import text_parts


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    doc, hit, found = words(text), set(), set()
    for item, passage in items:
        tokens = words(passage)
        n = min(10, len(tokens))
        for window in {tuple(tokens[i:i + n]) for i in range(len(tokens) - n + 1)} if n else ():
            for at in range(len(doc) - n + 1):
                if tuple(doc[at:at + n]) == window:
                    hit.update(range(at, at + n))
                    found.add(str(item))
    return len(doc), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


def made_up():
    draw = random.Random(3)
    vocabulary = ["the", "of", "a", "Über", "x9", *(f"w{i}" for i in range(60))]
    items = [(i, " ".join(draw.choice(vocabulary) for _ in range(draw.choice([3, 9, 10, 14, 30])))) for i in range(25)]
    items += [(30, ""), (31, None), (32, "Only-TWO"), (7, items[7][1] + " tail")]
    docs = [None, "", "...", "only two", "Only; TWO only two"]
    for _ in range(60):
        filler = [" ".join(draw.choice(vocabulary) for _ in range(draw.randrange(40))) for _ in range(3)]
        passage = words(draw.choice(items[:25])[1])
        cut = draw.randrange(3)
        docs.append(f"{filler[0]}, {' '.join(passage[cut:])}\n{filler[1]} {draw.choice(items[:25])[1].upper()} {filler[2]}")
    return docs, items


def test_equals_a_plain_search_in_one_or_several_slices(spark, tmp_path):
    docs, items = made_up()
    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {i: brute_force(d, items) for i, d in enumerate(docs)}
    rows = phrase_index.contamination(frame, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256) for r in rows} == expected
    assert all(r.contaminated == (r.n_hit > 0) and r.n_near_items >= r.n_items for r in rows)

    phrase_index.write_index(frame.withColumn("key", F.lit(1).cast("long")), str(tmp_path / "index"))
    parts = phrase_index.find_passages(spark, str(tmp_path / "index"), benchmark, slice_bytes=900).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, len(r["items"])) for r in parts} == {i: e[:3] for i, e in expected.items()}


def test_words_in_another_order_are_a_near_match(spark):
    frame = spark.createDataFrame([(1, "x gamma then alpha or beta y"), (2, "alpha beta")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, "alpha beta gamma")], "item_id long, text string")
    rows = {r.doc_id: (r.n_items, r.n_near_items) for r in phrase_index.contamination(frame, benchmark).collect()}
    assert rows == {1: (0, 1), 2: (0, 0)}


def test_empty_tables_and_repeated_rows(spark):
    frame = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, "a b")], "item_id long, text string")
    assert [r.n_hit for r in phrase_index.contamination(frame, benchmark).collect()] == [2, 2, 2]
    assert [r.n_hit for r in phrase_index.contamination(frame, benchmark.where("false")).collect()] == [0, 0, 0]
    assert phrase_index.contamination(frame.where("false"), benchmark).count() == 0


def test_texts_are_taken_in_parts_and_searched_in_one_pass(spark):
    batch = pa.RecordBatch.from_pydict({"text": ["ab", None, "cÜ", "long text", "", "x"]})
    assert [part.column("text").to_pylist() for part in text_parts(batch, "text", 4)] == [
        ["ab", None, "cÜ"], ["long text"], ["", "x"]]
    texts = ["One two", "", "three " * 50_000, "...", "four"]
    whole, firsts = phrase_index.word_hashes(texts)
    alone = [phrase_index.word_hashes([text])[0].tolist() for text in texts]
    assert whole.tolist() == [word for text in alone for word in text]
    assert firsts.tolist() == [0, 2, 2, 50_002, 50_002, 50_003]
    frame = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    found = phrase_index.contamination(frame, spark.createDataFrame([(5, "a b")], "item_id long, text string"))
    # A second function would keep another Python process in every task.
    assert found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
