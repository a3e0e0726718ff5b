"""Token alignment against a plain version that compares every two tokens of a text."""

import hashlib
import os
from collections import Counter

import pytest

from listinglake.llm.bpe_codec import printable_bytes
from listinglake.llm.token_alignment import Aligner, alignment_report, byte_level_vocabulary, sentence_piece_vocabulary

# Texts made up for this test, odd ones among them.
TEXTS = ["The cat sat on the mat.", "the  cat   sat ", "  ", " ", "x", "", None, "naïve café déjà-vu 東京 🙂🙂",
         "<|endoftext|> and </s> are plain text", "tab\tand\nnew\r\nline\n", "a▁b has a block", "it's we'll 12345 x=[]",
         "The cat sat on the mat.", "unbroken" * 400, " no break　wide", "word " * 3000, "nul \x00 here"]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_tokens(text, paths):
    """Ids and bytes of both whole-text encodings, or nothing where the bytes differ from the text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    tokenizer, model = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    tokenizer.encode_special_tokens = True
    byte_of = {c: b for b, c in enumerate(printable_bytes())}
    a = [(i, bytes(byte_of[c] for c in tokenizer.id_to_token(i)))
         for i in tokenizer.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
          else model.id_to_piece(i).replace("▁", " ").encode()) for i in model.encode(text)]
    whole = (" " + text).encode()
    return (a, b) if b"".join(t for _, t in a) == whole == b"".join(t for _, t in b) else ([], [])


def plain_alignment(text, paths):
    a, b = plain_tokens(text, paths) if text else ([], [])
    spans = []
    for tokens in (a, b):
        at, found = 0, []
        for i, letters in tokens:
            found.append((i, at, at + len(letters)))
            at += len(letters)
        spans.append(found)
    links = Counter((i, j) for i, s, e in spans[0] for j, u, v in spans[1] if s < v and u < e) if len(a) < 2500 else None
    ends = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
    groups = ["|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in spans)
              for low, high in zip([0, *ends], ends)] if len(a) < 2500 else None
    return len(a), len(b), groups, links


def test_links_and_groups_equal_comparing_all_tokens(spark, paths):
    texts = [t for t in TEXTS if t is None or len(t) < 5000]
    wanted = [plain_alignment(t, paths) for t in texts]
    documents = Counter(pair for *_, links in wanted for pair in links)
    highest = {}
    for (i, _), n in documents.items():
        highest[i] = max(highest.get(i, 0), n)
    rows = spark.createDataFrame([(k, t, "x", k) for k, t in enumerate(texts)], "doc_id long, text string, pairs string, row int")
    found = {r.doc_id: r for r in alignment_report(rows.repartition(3), *paths).collect()}
    assert len(found) == len(texts)
    for k, (n_a, n_b, groups, links) in enumerate(wanted):
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        assert tuple(found[k]) == (
            k, n_a, n_b, len(groups), sum(links.values()),
            sum(n for pair, n in links.items() if documents[pair] == highest[pair[0]]),
            sum(n * documents[pair] for pair, n in links.items()), digest), texts[k]


def test_long_texts_are_tokenized_as_a_whole(spark, paths):
    text = "word " * 3000
    row = alignment_report(spark.createDataFrame([(1, text)], "doc_id long, text string"), *paths).first()
    assert (row.n_a, row.n_b) == plain_alignment(text, paths)[:2]


def test_empty_table(spark, paths):
    assert alignment_report(spark.createDataFrame([], "doc_id long, text string"), *paths).count() == 0


def test_forgotten_windows_are_aligned_again(paths):
    import numpy as np

    aligner = Aligner(byte_level_vocabulary(paths[0]), sentence_piece_vocabulary(paths[1]), max_windows=1)
    for text in (" one two three", " three two one", " one two three"):
        (a, _), = aligner.first.table.encode_texts([text])
        (b, _), = aligner.second.table.encode_texts([text])
        rows, ends = aligner.align(a, b)
        assert ends[-1] == len(text) and len(rows) == 3
        assert np.all(np.diff(aligner.firsts)[rows] > 0)
