"""Token shards and the word codec against the tokenizer library, on small made-up texts."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from listinglake.llm import bpe_codec, token_shards
from listinglake.llm.token_shards import WaveletMatrix

TEXTS = ["Hello world, it's 2024!", "", None, "   two  spaces\n\nand\tlines ", "aaaaaaa !!'s don't'll 's",
         "Été ΑΣ ΣΑΣ 日本語 🙂", "x <|endoftext|> y<|startoftext|>", "Hello world, it's 2024!", "word " * 3000, "'"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(None, "no id", "extra"), (3, TEXTS[3], "extra")]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string").repartition(3)


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_word_codec_equals_the_library(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coder = library("word_bpe_49k.json")
    rows = bpe_codec.token_digests(documents, path).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        ids = coder.encode(text, add_special_tokens=False).ids
        decoded = coder.decode(ids, skip_special_tokens=False)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_token_shards_hold_the_library_ids_in_document_order(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coder = library("byte_bpe_50k.json")
    rows = sorted(token_shards.token_shard_report(documents, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 3, *range(4, len(TEXTS))]
    start = 0
    for row in rows:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        ids = coder.encode(text, add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_empty_table(spark, documents):
    empty = documents.where("false")
    for name, report in (("byte_bpe_50k.json", token_shards.token_shard_report),
                         ("word_bpe_49k.json", bpe_codec.token_digests)):
        assert report(empty, os.path.join(os.environ["TOKENIZER_DIR"], name)).count() == 0


@pytest.mark.parametrize("length", [0, 1, 8, 9, 1000])
def test_wavelet_matrix_access_rank_and_select(length):
    ids = np.random.default_rng(length).integers(0, 50, length)
    matrix = WaveletMatrix.build(ids, 6)
    assert (matrix.ids() == ids).all() and (matrix.access(np.arange(length)) == ids).all()
    for token in (0, 7, 49, 60):
        places = np.flatnonzero(ids == token)
        assert (matrix.select(token) == places).all()
        assert matrix.rank(token) == len(places)
        assert matrix.rank(token, length // 2) == (places < length // 2).sum()
