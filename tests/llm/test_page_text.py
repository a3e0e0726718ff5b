"""Main text of made-up pages: broken markup, side parts and layouts not seen in training."""

from listinglake.llm import page_text
from listinglake.llm.labelled_pages import LABELLED_PAGES, SENTENCES, SHORT

PAGE = ("<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>x='</p>'</script></head><body>"
        "<nav><ul><li><a href='/a>b'>Menu</a></li></ul></nav><!-- no <p>comment</p> --><article><h1>Head&nbsp;line</h1>"
        "<p><b>One  &amp; two<br>three<p>" + SENTENCES + "</p> a < b &copy 5</article><footer>&copy; me</footer>")
MAIN = "Head line One & two three " + SENTENCES + " a < b © 5"


def test_blocks_in_page_order_without_side_parts(spark):
    long_page = PAGE.replace(SENTENCES, " ".join([SENTENCES] * 2000))
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "plain < text"), (5, "u", long_page), (1, "u", PAGE),
            (6, "u", "<nav>only a menu</nav>"), (7, "u", PAGE[:300]), (8, "u", "<<p <!-- </div>&#xZ; <script>")]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    found = {r.page_id: r for r in page_text.page_texts(frame).collect()}
    assert found[1].text == MAIN and found[1].n_chars == len(MAIN)
    assert found[2].text == found[3].text == found[6].text == "" and found[2].n_chars == 0
    assert found[5].text == MAIN.replace(SENTENCES, " ".join([SENTENCES] * 2000))
    assert found[7].text.startswith("Head line One")
    assert page_text.page_texts(frame.where("false")).count() == 0


def test_hidden_elements_without_an_end_tag_end_with_their_parent():
    pages = {
        "<p>a <svg/>b</p><p>c</p>": "a b c", "<p>a <object data='x' />b</p><svg></svg><p>c</p>": "a b c",
        "<div>a <button>x</div><p>b</p><button>y</button><p>c</p>": "a b c",
        "<ul><li>a<select><option>x<option>y<li>b</ul>c": "a b c", "<p>a<object><b>x</p>b": "a b",
        "<div><p>a<svg><title/><g><path d='M0'/></div>b": "a b", "<p>a<template>x</p><p>b<noscript>y</p>c": "a b c",
        "<p>a<button><div>x</div><p>y</p></button> b</p>c": "a b c", "<p>a<svg><svg>x</svg>y</svg> b</p>": "a b",
        "<p>a<svg><title/><text>x</text></svg> b</p>": "a b", "<p>a</p><script>x</p><p>b</p>": "a", "a<button>x": "a",
    }
    assert {html: " ".join(words for _, words in page_text.parse_page(html).pieces) for html in pages} == pages


def test_held_out_layouts():
    right = total = 0
    for k, html in enumerate(LABELLED_PAGES):
        model = page_text.BlockModel.fit([page_text.parse_page(h) for j, h in enumerate(LABELLED_PAGES) if j != k])
        page = page_text.parse_page(html)
        labels, chances = page_text.labels_from_markup(page), model.marginals(page)
        right += sum((chances[b] >= 0.5) == labels[b] for b, _ in page.pieces)
        total += len(page.pieces)
    assert right >= 0.75 * total


def test_marginals_equal_summing_over_all_labellings():
    page = page_text.parse_page(f"<div class='menu'><p>{SHORT}</p><ul><li>a</li></ul></div><p>{SENTENCES}</p>")
    model = page_text.BlockModel.fit([page_text.parse_page(h) for h in LABELLED_PAGES])
    n, sums, total = len(page.blocks), [0.0] * len(page.blocks), 0.0
    odds = [1e6] + [2.718281828459045 ** sum(model.weights.get(f, 0) for f in page_text.features(b, page.blocks[b.parent]))
                    for b in page.blocks[1:]]
    for bits in range(2 ** n):
        state = [bits >> k & 1 for k in range(n)]
        weight = 1.0
        for k in range(n):
            weight *= odds[k] if state[k] else 1
            weight *= model.agreement[state[page.blocks[k].parent]][state[k]] if k else 1
        total += weight
        sums = [s + weight * on for s, on in zip(sums, state)]
    assert all(abs(s / total - m) < 1e-6 for s, m in zip(sums, model.marginals(page)))


def test_only_line_ends_part_words():
    html = "<article><p>data<wbr>base foo<img src=x>bar in<input>put<br>line<hr>end</p></article>"
    assert " ".join(words for _, words in page_text.parse_page(html).pieces) == "database foobar input line end"
