"""Each stage of the corpus pipeline on a few documents made up for the test."""

import os
import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


WORDS = ["".join(random.Random(i).choices("abcdefghijklmnop", k=3 + i % 6)) for i in range(400)]


def words(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture()
def docs(spark):
    def make(texts):
        return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()], COLUMNS)
    return make


@pytest.fixture()
def folder(spark, scratch_dir):
    spark.createDataFrame([(i, 1, i % 2) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, words(900, 20)), (2, None), (2, "")], "item_id long, text string").write.parquet(
        f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def kept(df):
    return {r.doc_id: r.text for r in df.collect()}


def test_toxic_documents_go(spark, docs, folder):
    texts = {i: words(i) + (" vilescum hatebag" * 3 if i % 2 else "") for i in range(60)}
    texts |= {100: None, 101: "", 102: words(102), 103: words(103) + " vilescum hatebag" * 3, 104: words(104, 30_000)}
    got = kept(pipeline.drop_toxic(spark, docs(texts), folder))
    assert got == {i: t for i, t in texts.items() if i >= 100 and i != 103 or i < 60 and i % 2 == 0}


def test_the_first_of_near_duplicates_stays(spark, docs, folder):
    texts = {5: words(5), 6: words(5), 7: words(5) + " more", 8: words(8), 9: None, 10: None, 11: "", 12: ""}
    got = kept(pipeline.keep_one_of_near_duplicates(spark, docs(texts), folder))
    assert got == {i: texts[i] for i in (5, 8, 9, 10, 11, 12)}


def test_only_repeats_are_cut(spark, docs, folder):
    passage = "é" * 10 + words(1, 12) + "é"
    texts = {1: f"one {passage} end", 2: f"� two {passage[:-1]}ê three �", 3: "broken � text", 4: None, 5: "",
             6: words(6, 20_000)}
    frame = docs(texts)
    out = pipeline.cut_repeated_passages(spark, frame, folder)
    got = kept(out)
    # The space before the passage repeats as well, and so does the first byte of "ê".
    assert out.columns == frame.columns and got == texts | {2: "� two three �"}
    assert {r.doc_id: r.n_chars for r in out.collect()} == {i: len(t or "") for i, t in got.items()}


def test_benchmark_leaks_go(spark, docs, folder):
    item = words(900, 20)
    texts = {1: f"{words(1)} {item} {words(2)}", 2: words(3), 3: None, 4: "", 5: item, 6: item}
    assert kept(pipeline.drop_benchmark_leaks(spark, docs(texts), folder)) == {i: texts[i] for i in (2, 3, 4)}


def test_encoding_keeps_all_documents(spark, docs, folder):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    texts = {1: "some text", 2: None, 3: "", 4: "some text"}
    got = {r.doc_id: r.decoded for r in pipeline.encode(spark, docs(texts), folder).collect()}
    assert got == {i: t or "" for i, t in texts.items()}


def test_stages_take_empty_tables(spark, docs, folder):
    none = docs({1: "a"}).limit(0)
    for name, stage in pipeline.STAGES:
        if name != "SentencePiece encoding" or os.environ.get("TOKENIZER_DIR"):
            assert stage(spark, none, folder).count() == 0, name
