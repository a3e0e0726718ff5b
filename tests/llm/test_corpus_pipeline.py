"""The corpus pipeline on a small made-up corpus: what must go goes, and the rest stays."""

import os

from tokenizers import Tokenizer

import corpus_pipeline


def words(start, n):
    return " ".join(f"w{(start * 31 + k * k + k) % 9973}" for k in range(n))


def test_each_stage_takes_effect(spark, tmp_path):
    base = [(i, words(i, 80), "en", "s", 0) for i in range(60)]
    junk = [(100 + i, " ".join(f"{w}***" for w in words(i + 500, 80).split()), "en", "s", 0) for i in range(40)]
    # A made-up password.
    more = [(200, base[3][1] + " tail", "en", "s", 0), (3, base[3][1], "en", "s", 0), (201, "too short", "en", "s", 0),
            (202, words(900, 60) + " " + words(901, 12), "en", "s", 0),
            (203, words(903, 60) + " password=abcdef1234567890 end", "en", "s", 0), (204, None, None, None, None)]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(base + junk + more, columns).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 100)) for i, *_ in base + junk]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, words(901, 12))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(rows) == [*range(60), 203]
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert rows[203].token_ids == coder.encode(words(903, 60) + " [secret] end", add_special_tokens=False).ids


def test_short_benchmark_items_drop_no_documents(spark, tmp_path):
    items = [(1, "The"), (2, "one two three"), (3, "a b c d e f g h i"), (4, "É2 b c d e f g h i J"), (5, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = ["the end", "one, two, three", "a b c d e f g h i", "x É2 b c d-e f g h i j y", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 4]


def test_other_columns_go_through_whatever_their_names(spark, tmp_path):
    extra = ["secrets", "key", "row", "kinds", "others", "spans", "n"]
    base = [(i, words(i, 80), "en", "s", 0, *(f"{c}{i}" for c in extra)) for i in range(30)]
    # A made-up password.
    base[5] = (5, words(5, 80) + " password=abcdef1234567890", *base[5][2:])
    docs = spark.createDataFrame(base + [base[3]] * 2, "doc_id long, text string, lang string, source string, n_chars long, "
                                 + ", ".join(f"`{c}` string" for c in extra))
    spark.createDataFrame([(i, 1) for i in range(30)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, "x")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
    rows = {r.doc_id: r for r in docs.collect()}
    assert len(rows) == docs.count() == 30
    assert all(r[c] == f"{c}{i}" for i, r in rows.items() for c in extra)
    assert rows[5].text == words(5, 80) + " [secret]" and rows[5].n_chars == len(rows[5].text)
