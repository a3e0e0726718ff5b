"""Near-duplicate groups against all-pairs comparison, on small made-up texts."""

import random

import pytest

from listinglake.operators.components import connected_components
from listinglake.llm.near_duplicates import duplicate_groups


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = {}
    for (doc, _), g in zip(rows, group):
        ids[g] = min(ids.get(g, doc), doc)
    return [(doc, len(s), ids[g]) for (doc, _), s, g in zip(rows, sets, group)]


def made_up_rows():
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(12):
        base = [draw.choice(words) for _ in range(draw.choice([30, 80, 200]))]
        for edits in [0, 0, 1, 1, 2, 2, 3, 4, 6, 9]:
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append(" ".join(copy))
    rows += ["", None, " \n ", "one two", "ONE  two", "one", "é two three four five", "É two three four five"]
    return list(enumerate(rows))


@pytest.mark.parametrize("block", [2048, 4])
def test_groups_equal_all_pairs_comparison(spark, block):
    rows = made_up_rows()
    frame = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, node int").repartition(4)
    found = sorted((r.doc_id, r.n_shingles, r.component_id) for r in duplicate_groups(frame, block=block).collect())
    assert found == brute_force(rows)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, None), (None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(str, ((r.doc_id, r.component_id, r.kept) for r in duplicate_groups(frame).collect())))
    assert found == sorted(map(str, [(1, 1, True), (1, 1, True), (None, 1, False), (2, 2, True), (None, None, True)]))
    assert duplicate_groups(frame.where("false")).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101)]
    frame = spark.createDataFrame(links, "a long, b long")
    found = {r.node: r.root for r in connected_components(frame).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}
