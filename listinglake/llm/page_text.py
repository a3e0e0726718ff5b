"""Main text of web pages by a graphical model over the tree of their blocks.

Every block element is main text or not. Its own features give it odds, and
potentials between parent and child make neighbours in the tree agree as
often as they do on labelled pages. Passing messages from the leaves to the
root and back gives each block's exact marginal probability.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listinglake.llm.arrow_rows import append_column, texts_of
from listinglake.llm.labelled_pages import LABELLED_PAGES

SAMPLE_PAGES = 400
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>"""
                    r"""|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.DOTALL)
ATTRIBUTE = re.compile(r"""(class|id|role|data-main)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# Elements whose content is never text of the page: up to their end tag whatever it holds, or other elements.
RAW_HIDDEN = {"script", "style", "title", "textarea", "iframe"}
HIDDEN = {"noscript", "template", "select", "button", "svg", "object"}
EMPTY = {"br", "img", "hr", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}
# Empty elements that end a line; the others can stand inside a word.
LINE_ENDS = {"br", "hr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
# Elements that an opening tag of the same set ends, and what their search must not leave.
ENDED_BY_NEXT = [({"li"}, {"ul", "ol"}), ({"dt", "dd"}, {"dl"}), ({"td", "th"}, {"tr", "table"}), ({"tr"}, {"table"}),
                 ({"option"}, {"select"})]
MAIN_TAGS, SIDE_TAGS = {"article", "main"}, {"nav", "header", "footer", "aside", "form"}


@dataclass
class Block:
    """A block element: its parent's number, its attributes and what text it holds itself."""

    parent: int
    tag: str
    names: str
    mark: str
    chars: int = 0
    linked: int = 0
    stops: int = 0


@dataclass
class Page:
    """The blocks of a page in document order, and its text pieces with their blocks."""

    blocks: list[Block] = field(default_factory=lambda: [Block(-1, "page", "", "")])
    pieces: list[tuple[int, str]] = field(default_factory=list)


def _markup(found: re.Match) -> tuple[str, str, str]:
    """Slash of an end tag, name and attributes; a comment or declaration has no name."""
    return found[1] or found[4] or "", (found[2] or found[5] or "").lower(), found[3] or found[6] or ""


def _is_empty(tag: str, attributes: str, in_svg: bool) -> bool:
    """Whether an element ends with its opening tag; a closing slash counts for objects and in drawings."""
    return tag in EMPTY or attributes.endswith("/") and (in_svg or tag in ("svg", "object"))


def _after_raw(html: str, tag: str, at: int) -> int:
    last = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(html, at)
    return last.end() if last else len(html)


def hidden_ends(html: str) -> dict[int, int]:
    """Where hidden elements end that have an end tag of their own, by the end of their opening tag."""
    ends, stack, opened, at = {}, [], Counter(), 0
    lower = html.lower()
    if not any("<" + tag in lower for tag in HIDDEN):
        return ends
    while found := MARKUP.search(html, at):
        at = found.end()
        ending, tag, attributes = _markup(found)
        if ending:
            while opened[tag]:
                last, start = stack.pop()
                opened[last] -= 1
                if last == tag:
                    if tag in HIDDEN:
                        ends[start] = at
                    break
        elif not tag or _is_empty(tag, attributes, opened["svg"] > 0):
            continue
        elif tag in RAW_HIDDEN:
            at = _after_raw(html, tag, at)
        else:
            stack.append((tag, at))
            opened[tag] += 1
    return ends


def parse_page(html: str) -> Page:
    """Read a page, however broken: open elements end with their parents, and stray ends are ignored."""
    page, stack, at, text = Page(), [("page", 0)], 0, []
    ends, unended = hidden_ends(html), False

    def end_piece() -> None:
        words = " ".join(unescape("".join(text)).split())
        text.clear()
        if words:
            block = page.blocks[stack[-1][1]]
            block.chars += len(words)
            block.stops += sum(map(words.count, ".!?,;"))
            page.pieces.append((stack[-1][1], words))

    def close(tags: set[str], within: set[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in tags:
                if any(tag not in INLINE for tag, _ in stack[depth:]):
                    end_piece()
                del stack[depth:]
                return
            if stack[depth][0] in within:
                return

    while found := MARKUP.search(html, at):
        hidden = {tag for tag, _ in stack} & HIDDEN if unended else ()
        piece = "" if hidden else html[at:found.start()]
        text.append(piece)
        if piece and any(tag == "a" for tag, _ in stack):
            page.blocks[stack[-1][1]].linked += len(piece)
        at = found.end()
        ending, tag, attributes = _markup(found)
        if not tag:
            continue
        if ending:
            close({tag}, set())
        elif tag in EMPTY:
            text.append(" " if tag in LINE_ENDS else "")
        elif attributes and _is_empty(tag, attributes, "svg" in hidden):
            continue
        elif tag in RAW_HIDDEN:
            at = _after_raw(html, tag, at)
        elif at in ends:
            at = ends[at]
        elif tag in HIDDEN:
            stack.append((tag, stack[-1][1]))
            unended = True
        elif tag in INLINE:
            stack.append((tag, stack[-1][1]))
        else:
            close({"p"}, {"table", "td", "div", "section", "article"})
            for tags, within in ENDED_BY_NEXT:
                if tag in tags:
                    close(tags, within)
            end_piece()
            values = defaultdict(str, {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)})
            page.blocks.append(Block(stack[-1][1], tag, " ".join((values["class"], values["id"], values["role"])),
                                     values["data-main"]))
            stack.append((tag, len(page.blocks) - 1))
    if not (unended and {tag for tag, _ in stack} & HIDDEN):
        text.append(html[at:])
    end_piece()
    return page


def name_words(block: Block) -> set[str]:
    words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", block.names).lower())
    return {w.removesuffix("s") for w in words}


def features(block: Block, parent: Block) -> list[str]:
    """What tells about a block: tag and names of it and its parent, and the kind and amount of its text."""
    found = ["tag " + block.tag, "in " + parent.tag, *("name " + w for w in name_words(block)),
             *("within " + w for w in name_words(parent))]
    if block.chars:
        found += [f"length {int(log1p(block.chars) / 1.5)}", f"links {min(3 * block.linked // block.chars, 3)}",
                  f"stops {min(block.stops, 3)}"]
    return found


def labels_from_markup(page: Page) -> list[bool] | None:
    """Which blocks lie in marked main text or else in a page's own main element; None if it has neither.

    The blocks around main text count as main too, so that side parts never hold any.
    """
    marked = any(b.mark for b in page.blocks)
    if not marked and not any(b.tag in MAIN_TAGS for b in page.blocks):
        return None
    labels = []
    for block in page.blocks:
        inside = labels[block.parent] if labels else False
        if marked:
            labels.append(block.mark == "1" if block.mark else inside)
        else:
            labels.append(block.tag not in SIDE_TAGS and (inside or block.tag in MAIN_TAGS))
    for number in range(len(labels) - 1, 0, -1):
        labels[page.blocks[number].parent] |= labels[number]
    return labels


@dataclass
class BlockModel:
    """Log-odds of features, and how much a child's label depends on its parent's."""

    weights: dict[str, float]
    agreement: list[list[float]]

    @staticmethod
    def fit(pages: list[Page], steps: int = 1500, rate: float = 2.0, decay: float = 1e-4) -> BlockModel:
        """Logistic weights by gradient descent; potentials from the labels of parents and children."""
        rows, targets, pairs = [], [], np.ones((2, 2))
        for page in pages:
            if (labels := labels_from_markup(page)) is None:
                continue
            for block, label in zip(page.blocks[1:], labels[1:]):
                rows.append(features(block, page.blocks[block.parent]))
                targets.append(label)
                pairs[int(labels[block.parent]), int(label)] += 1
        # Equal blocks occur very often; each kind counts once with its number.
        kinds = Counter((tuple(sorted(r)), t) for r, t in zip(rows, targets))
        names = {n: k for k, n in enumerate(sorted({n for row, _ in kinds for n in row}))}
        matrix = np.zeros((len(kinds), len(names)))
        for k, (row, _) in enumerate(kinds):
            matrix[k, [names[n] for n in row]] = 1
        wanted = np.array([t for _, t in kinds], float)
        counts = np.array(list(kinds.values()), float) / len(rows)
        weights = np.zeros(len(names))
        for _ in range(steps):
            guess = 1 / (1 + np.exp(-np.clip(matrix @ weights, -30, 30)))
            weights -= rate * (matrix.T @ (counts * (guess - wanted)) + decay * weights)
        joint = pairs / pairs.sum()
        agreement = joint / np.outer(joint.sum(axis=1), joint.sum(axis=0))
        return BlockModel(dict(zip(names, weights.tolist())), agreement.tolist())

    def marginals(self, page: Page) -> list[float]:
        """Each block's probability of being main text, by messages up and down the tree."""
        (p00, p01), (p10, p11) = self.agreement
        odds = [np.exp(np.clip(sum(self.weights.get(f, 0.0) for f in features(b, page.blocks[b.parent])), -30, 30)).item()
                for b in page.blocks]
        odds[0] = 1e6  # the page itself is around its main text
        below = list(odds)  # odds from a block and everything under it
        up = [1.0] * len(odds)
        for k in range(len(odds) - 1, 0, -1):
            up[k] = (p10 + p11 * below[k]) / (p00 + p01 * below[k])
            parent = page.blocks[k].parent
            below[parent] = min(max(below[parent] * up[k], 1e-100), 1e100)
        whole = list(below)
        for k in range(1, len(odds)):
            rest = whole[page.blocks[k].parent] / up[k]  # the parent without this child
            whole[k] = min(max(below[k] * (p01 + p11 * rest) / (p00 + p10 * rest), 1e-100), 1e100)
        return [o / (1 + o) for o in whole]

    def main_text(self, html: str, least: float = 0.5) -> str:
        """The text of all blocks that are probably main text, in page order, joined by blanks."""
        page = parse_page(html)
        chances = self.marginals(page)
        return " ".join(words for block, words in page.pieces if chances[block] >= least)


def fit_on_pages(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> BlockModel:
    """Learn from the library's labelled pages and a sample that its own markup labels.

    About ``sample_pages`` pages, chosen by hash and never more than twice as
    many, are used if they have a main or article element.
    """
    pages = pages.where("html is not null")
    share = sample_pages / max(pages.count(), 1)
    chosen = F.pmod(F.xxhash64(F.lit("sample"), "html"), F.lit(1_000_000)) < int(share * 1_000_000) + 1
    sample = [r.html for r in pages.where(chosen).select("html").limit(2 * sample_pages).collect()]
    # Both sources weigh about the same, however many pages the sample has.
    times = 1 + len(sample) // len(LABELLED_PAGES)
    return BlockModel.fit([parse_page(html) for html in LABELLED_PAGES] * times + [parse_page(html) for html in sample])


def extract_main_text(pages: DataFrame, model: BlockModel, into: str = "text") -> DataFrame:
    """Add the main text of every whole page; it is empty for a null page or one without main text."""
    pages = pages.drop(into)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                yield append_column(part, into, pa.array(map(model.main_text, texts_of(part, "html")), pa.string()))

    return pages.mapInArrow(run, T.StructType([*pages.schema, T.StructField(into, T.StringType())]))


def page_texts(pages: DataFrame) -> DataFrame:
    """Every page's main text and its length in characters."""
    model = fit_on_pages(pages)
    return extract_main_text(pages.select("page_id", "url", "html"), model).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
