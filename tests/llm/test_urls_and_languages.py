"""URL verdicts and language labels, on small made-up pages and texts."""

import random

import numpy as np

from listinglake.llm import host_reputation, language_spans

URLS = {
    "http://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
    "https://a.example.net/fr/": ("a.example.net", "/fr/", "net/", "block"),
    "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
    "https://example.com/de/a?b": ("example.com", "/de/a", "example.com/de/", "block"),
    "//x.org/fr/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    "https://x.org/fr": ("x.org", "/fr", None, "allow"), "x://h.net#/a": ("h.net", "", None, "allow"),
}


def test_url_parts_rules_and_reputation(spark):
    pages = [(i, u, "<p>x</p>") for i, u in enumerate(URLS)]
    pages += [(100 + i, f"http://bad.example.org/{i}", f"<b>&amp;</b><p>junk page, number {i}</p>") for i in range(60)]
    pages += [(200 + i, f"http://good.example.org/{i}", f"<p>fine page, number {i}</p>") for i in range(60)]
    documents = [(i, f"head\n{kind} page & number {i % 100}") for i, kind in
                 [(k, "junk") for k in range(60)] + [(100 + k, "fine") for k in range(60)]] + [(999, None)]
    labels = [(i, int(i >= 100), 0) for i, _ in documents]
    frames = [spark.createDataFrame(rows, schema) for rows, schema in (
        (pages, "page_id long, url string, html string"), (documents, "doc_id long, text string"),
        (labels, "doc_id long, quality int, toxic int"))]
    rows = {r.page_id: r for r in host_reputation.judge_urls(*frames).collect()}
    assert {i: (rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict) for i in range(len(URLS))} == dict(enumerate(URLS.values()))
    assert {rows[100 + i].verdict for i in range(60)} == {"block"}
    assert {rows[200 + i].verdict for i in range(60)} == {"allow"}
    unlabelled = host_reputation.judge_urls(frames[0], frames[1], frames[2].where("false"))
    assert unlabelled.where("rule is null and verdict = 'block'").count() == 0
    assert host_reputation.judge_urls(frames[0].where("false"), *frames[1:]).count() == 0


def made_up_language(letters, seed):
    draw = random.Random(seed)
    words = ["".join(draw.choice(letters) for _ in range(draw.randint(2, 7))) for _ in range(200)]
    return lambda n: " ".join(draw.choice(words) for _ in range(n))


def test_spans_of_a_mixed_text_and_held_out_documents(spark):
    one, two, three = (made_up_language(*x) for x in (("aeiklmn", 1), ("ourstbn", 2), ("абвгдежз", 3)))
    rows = [(3 * i + k, f(40), name) for i in range(60) for k, (f, name) in enumerate(((one, "aa"), (two, "bb"), (three, "cc")))]
    mixed = one(30) + " " + two(30)
    rows += [(1000, None, "aa"), (1001, "12 34 !", "aa"), (1002, mixed, None), (1003, "", None), (None, one(20), "aa")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_spans.document_languages(frame).collect()}
    assert len(found) == len(rows)
    assert all(found[i].lang_pred == lang for i, text, lang in rows[:180])
    assert [found[i].lang_pred for i in (1000, 1001, 1003)] == ["und"] * 3
    assert found[None].lang_pred == "aa" and all(0 <= r.score <= 1 for r in found.values())
    model = language_spans.fit_on_sample(frame)
    spans = language_spans.label_languages(frame.where("doc_id = 1002"), model).first().lang_spans
    assert [s.lang for s in spans] == ["aa", "bb"]
    assert abs(spans[0].end - mixed.index(" ", spans[0].end - 1)) <= 10 and spans[1].end == len(mixed)
    assert language_spans.document_languages(frame.where("false")).count() == 0


def test_rare_languages_are_learned(spark):
    common, rare = made_up_language("aeiklmn", 1), made_up_language("абвгдежз", 3)
    rows = [(i, common(5), "aa") for i in range(3000)] + [(5000 + i, rare(5), f"r{i}") for i in range(3)]
    rows += [(6000, "same text", "rr")] * 500 + [(7000, "x", None), (7001, None, "none")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language_spans.fit_on_sample(frame, 40).languages == ["aa", "r0", "r1", "r2", "rr"]
    assert language_spans.fit_on_sample(frame.where("false")).languages == []


def test_best_path_equals_trying_every_path():
    draw = np.random.default_rng(4)
    firsts = np.array([0, 4, 4, 5, 10])
    scores = -draw.random((10, 3)) * 5
    path = language_spans.best_path(scores, firsts, 2.0)

    def value(languages, part):
        return sum(part[k, l] for k, l in enumerate(languages)) - 2.0 * sum(a != b for a, b in zip(languages, languages[1:]))

    for a, b in zip(firsts, firsts[1:]):
        if b > a:
            every = np.array(np.meshgrid(*[range(3)] * (b - a))).reshape(b - a, -1).T.tolist()
            assert np.isclose(value(path[a:b].tolist(), scores[a:b]), max(value(p, scores[a:b]) for p in every))
