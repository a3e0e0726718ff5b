"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from listinglake.llm.collocations import (
    SLICE_CHARS, _word_slices, collocations, frequent_beginnings, lead_windows, phrase_counts)


def plain_collocations(rows, least, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", text or ""):
            words = [w.encode().lower().decode() for w in re.findall(r"[^ \t]+", piece)]
            totals[lang or "und"] += len(words)
            for i in range(len(words)):
                for k in range(1, min(4, len(words) - i) + 1):
                    counts[lang or "und", tuple(words[i:i + k])] += 1
    phrases = {key: n for key, n in counts.items() if len(key[1]) > 1 and n >= least}
    found = []
    for (lang, words), a in phrases.items():
        inside = any(100 * n >= 80 * a for (other, longer), n in phrases.items()
                     if other == lang and len(longer) > len(words)
                     and any(longer[i:i + len(words)] == words for i in range(len(longer))))
        if not inside:
            score, _, left, right = min(
                (2000000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k,
                 counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words)))
            found.append((lang, " ".join(words), a, left, right, totals[lang], score))
    ranked = []
    for lang in totals:
        own = sorted((f for f in found if f[0] == lang), key=lambda f: (-f[6], -f[2], f[1].encode()))[:top]
        ranked += [(f[0], rank, *f[1:]) for rank, f in enumerate(own, 1)]
    return sorted(ranked)


def made_up_rows():
    """Random texts of few words, so that phrases repeat, with odd ones among them."""
    draw = random.Random(5)
    words = ["The", "the", "new", "york", "New", "éÉ", "a b", "x", "-", "it's", "Ünal", "🙂"]
    gaps = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "; "]
    rows = [("".join(draw.choice(words) + draw.choice(gaps) for _ in range(draw.randrange(60))),
             draw.choice(["en", "en", "fr", None, "und"])) for _ in range(150)]
    return rows + [rows[3]] * 40 + [(None, "en"), ("", None), ("...", "de"), ("once only", "xx"), (" ", "en")]


def test_equals_plain_count(spark):
    rows = made_up_rows()
    frame = spark.createDataFrame([(t, x, "clash") for t, x in rows], "text string, lang string, w1 string").repartition(5)
    for top in (2000, 7):
        found = sorted(map(tuple, collocations(frame, least=20, top=top).collect()))
        assert found == plain_collocations(rows, 20, top)
        assert len(found) > 10


def test_counts_of_all_words_include_rare_ones(spark):
    frame = spark.createDataFrame([("a b. c", "en"), ("d", None)], "text string, lang string")
    assert {(r.lang, tuple(r.words), r.n) for r in phrase_counts(frame, 2).collect()} == {("en", (), 3), ("und", (), 1)}


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_large_batches_are_worked_on_in_small_slices():
    texts = ["one two three " * 200] * 400
    slices = list(_word_slices(pa.RecordBatch.from_pydict({"text": texts, "lang": ["en"] * 400})))
    assert max(len(text) for _, text, *_ in slices) <= SLICE_CHARS <= 250_000
    assert "".join(text for _, text, *_ in slices) == "".join(texts)
    assert sum(len(starts) for _, _, starts, *_ in slices) == 400 * 600


def test_every_word_leads_one_window_whose_beginnings_are_summed_across_batches(spark):
    """Made-up numbers of three bits; batches of two rows cut through windows that begin alike."""
    frame = spark.createDataFrame([("a b c d e. a b", "en")] * 3, "text string, lang string")
    known = np.sort(np.concatenate([s[4] for s in _word_slices(
        pa.RecordBatch.from_pydict({"text": ["a b c d e"], "lang": ["en"]}))]).view(np.int64))
    vocabulary = spark.sparkContext.broadcast((known, np.ones(5, np.int64)))
    assert lead_windows(frame.coalesce(1), vocabulary, 3).agg(F.sum("n")).first()[0] == 3 * 5

    rows = [(1 << 3 | 2, 3 << 3 | 4, 5), (1 << 3 | 2, 3 << 3 | 5, 6), (1 << 3 | 2, 3 << 3, 7), (1 << 3 | 2, 0, 8),
            (1 << 3 | 2, 4 << 3 | 1, 1), (2 << 3 | 2, 0, 10), (2 << 3 | 3, 0, 9)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        found = frequent_beginnings(spark.createDataFrame(rows, "first_two long, last_two long, n long"), 3, 6).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, found)) == [(1, 2, 0, 0, 27), (1, 2, 3, 0, 18), (1, 2, 3, 5, 6), (2, 2, 0, 0, 10), (2, 3, 0, 0, 9)]
