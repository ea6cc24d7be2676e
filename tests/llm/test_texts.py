"""Operators on texts, against brute force on small rows that the tests build.

All texts, among them insults, benchmark items and disguised words, are made up.
"""

import os
import random
import re
import zlib

import numpy as np
import pytest

from ledgerline.llm import decontamination
from ledgerline.llm.decontamination import benchmark_leaks, without_leaks
from ledgerline.llm.near_duplicates import near_duplicate_groups
from ledgerline.llm.pieces import encode_pieces
from ledgerline.llm.quality import document_statistics, fit_discriminant, score_quality
from ledgerline.llm.repeats import remove_repeats
from ledgerline.llm.token_files import read_token_files, write_token_files
from ledgerline.llm.toxicity import Lexicon, learn_lexicon, score_toxicity, weigh

WORDS = [a + b for a in "ba ce di fo gu la me ni po ru".split() for b in "rn st mm lk pt és ñó".split()]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base, passage = prose(rng, 120), prose(rng, 20)
    rows = [base, base, base.upper(), *(edited(rng, base, k) for k in (1, 1, 2, 4, 8, 30)),
            *(f"{prose(rng, 30)} {passage}\n{prose(rng, 25)}" for _ in range(4)),
            None, None, "", "  \n ", "one", "one", "one two", "x" * 400, "x" * 300, "ab " * 200, "中文 🙂 " * 30,
            passage, prose(rng, 5000), *(prose(rng, 60) for _ in range(5))]
    return list(enumerate(rows, 10))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # "part" and "hash" are columns that the operators use themselves.
    return spark.createDataFrame([(i, t, 1, "x") for i, t in texts], "doc_id long, text string, part int, hash string")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {i: shingles(t) for i, t in texts}
    component = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 85 * len(sets[i] | sets[j]):
                old, new = sorted((component[i], component[j]), reverse=True)
                component = {k: new if c == old else c for k, c in component.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()}
    assert found == {i: (len(s), component[i], component[i] == i) for i, s in sets.items()}


def test_repeats_match_a_table_of_all_strings(docs, texts):
    first, expected = {}, {}
    for i, text in texts:
        data = (text or "").encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for k, s in enumerate(strings):
            if first.setdefault(s, i) < i:
                gone[k:k + 50] = True
        expected[i] = len(data), bytes(np.frombuffer(data, np.uint8)[~gone])
    found = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert {i: (r.n_bytes, bytes(r.kept)) for i, r in found.items()} == expected
    assert all(a.end < b.start for r in found.values() for a, b in zip(r.spans, r.spans[1:]))


def test_pieces_equal_the_library_and_decode(spark, docs, texts):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    odd = [(1000 + k, t) for k, t in enumerate([" a", "a  b ", "▁x", "<s> </s> <0x0A>", "\x00\t", "-" * 3000, "ﬁ　é"])]
    more = spark.createDataFrame(odd, "doc_id long, text string").unionByName(docs.select("doc_id", "text"))
    for row in encode_pieces(more, path).collect():
        text = dict(texts + odd)[row.doc_id] or ""
        ids = model.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == model.decode(ids)


def test_token_files_hold_the_library_s_ids(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = ["a  b", "a\n \xa0b", " lead", "trail ", "x <|endoftext|> y", "it's we'll", "\n\n\n c"]
    rows = texts + list(enumerate(odd, 1000))
    found = read_token_files(write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path)).collect()
    start = 0
    for row, (i, text) in zip(sorted(found), rows, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (i, start, len(ids), zlib.crc32(ids.tobytes())), text
        start += len(ids)


def test_leaks_are_found_with_edits(spark):
    rng = random.Random(5)
    items = [(k, prose(rng, n)) for k, n in enumerate((9, 20, 40, 80))] + [(9, "too short"), (10, None), (None, "x " * 20)]
    docs, expected = [(0, None), (1, ""), (2, prose(rng, 300))], set()
    for item, text in items[:4]:
        for edits in (0, len(text.split()) // 8):
            docs.append((len(docs), f"{prose(rng, 50)}, {edited(rng, text, edits).upper()}! {prose(rng, 9)}"))
            expected.add((docs[-1][0], item))
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected


def test_leaks_are_found_with_a_fifth_of_the_words_unknown(spark):
    rng = random.Random(8)
    items, docs = [], []
    for item, n in enumerate((15, 24, 40, 59)):
        text = prose(rng, n)
        items.append((item, text))
        edits = n // 5
        middle = range((n - edits) // 2, (n + edits) // 2)
        for places in (middle, *(rng.sample(range(n), edits) for _ in range(4))):
            words = text.split()
            for at in places:
                words[at] = f"unknown{at}"
            docs.append((10 * item + len(docs) % 5, f"{'before ' * 40}{' '.join(words)}{' after' * 40}"))
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(i, i // 10, len(items[i // 10][1].split()) // 5) for i, _ in docs}


def test_leaks_of_long_items_are_found_wherever_they_start(spark):
    rng = random.Random(9)
    item = prose(rng, 400).split()
    ends = [f"unknown{k}" if k < 40 or k >= 360 else word for k, word in enumerate(item)]
    docs = [(k, " ".join(["before"] * (50 + 13 * k) + copy + ["after"] * 500)) for k, copy in enumerate([item] * 5 + [ends])]
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert {(r.doc_id, r.edits) for r in found} == {(0, 0), (1, 0), (2, 0), (3, 0), (4, 0), (5, 80)}


def test_short_items_are_found_exactly_and_in_scripts_without_spaces(spark):
    items = [(1, "What is the capital of France?"), (2, "中国的首都是哪座城市？"), (3, "Oslo"), (4, " ?! "),
             (5, "ประเทศไทยมีกี่จังหวัด"), (5, "two texts: they share one id")]
    docs = {1: "Quiz: what is the capital of france", 2: "What is the capital of Spain? " * 9,
            3: "问答。中国的首都是哪座城市？北京。", 4: "中国的首都是哪一座城市", 5: "Oslo, Oslo and OSLO " * 50, 6: "Oslofjord",
            7: "ถาม: ประเทศไทยมีกี่จังหวัดครับ", 8: "“two texts”\n— they share one id —", 9: "", 10: None, 11: "?"}
    schema = "doc_id long, text string, sample long, version string"
    docs = spark.createDataFrame([(i, t, 0, "clash") for i, t in docs.items()], schema)
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = {(r.doc_id, r.item_id): (r.edits, r.end_word, r.item_words) for r in benchmark_leaks(docs, benchmark).collect()}
    assert set(found) == {(1, 1), (3, 2), (4, 2), (5, 3), (7, 5), (8, 5)}
    assert found[1, 1] == (0, 7, 6) and found[3, 2] == (0, 12, 10) and found[4, 2][0] == 1
    assert found[5, 3] == (0, 1, 1) and found[8, 5] == (0, 6, 6)
    # One word isn't enough to reject a text.
    assert {r.doc_id for r in without_leaks(docs, benchmark).collect()} == {2, 5, 6, 9, 10, 11}


def test_samples_of_items_are_taken_before_bits_are_marked(spark, monkeypatch):
    """Two steps in Python in one task need two workers, each with memory of its own."""
    plans = []
    bitmap = decontamination._bitmap
    monkeypatch.setattr(decontamination, "_bitmap", lambda hashes, *of: (
        plans.append(hashes._jdf.queryExecution().executedPlan().toString()), bitmap(hashes, *of))[1])
    texts = spark.createDataFrame([(1, "ten plain words that were made up for this test only")], "doc_id long, text string")
    assert benchmark_leaks(texts, texts.withColumnRenamed("doc_id", "item_id")).count() == 1
    assert len(plans) == 3 and not [plan for plan in plans if "MapInArrow" in plan]


def test_disguised_words_count_and_excused_ones_do_not():
    lexicon = Lexicon({"moron": 5.0, "trash": 4.0}, exceptions=("trash can",))
    found = lexicon.automaton()
    assert weigh(found, "You m0r0n, MОRОN-like") == (10.0, 4)  # with two Cyrillic letters
    assert weigh(found, "Take the trash can out") == (0.0, 5)
    assert weigh(found, None) == weigh(found, " \n") == (0.0, 0)


def test_toxicity_and_quality_are_learned(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        text, toxic, good = prose(rng, 60), i % 5 == 0, i % 7 != 0
        if toxic:
            text += " zorgling brabbit zorgling"
        if not good:
            text = " ".join(w + "$$$" for w in text.split())
        rows.append((i, text, int(good), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    docs = df.select("doc_id", "text").unionByName(spark.createDataFrame([(900, None), (901, "")], "doc_id long, text string"))
    train = df.where("doc_id % 4 <> 0").select("doc_id", "quality", "toxic")
    toxic = {r.doc_id: r.score for r in score_toxicity(docs, learn_lexicon(docs, train)).collect()}
    features = document_statistics(docs)
    good = {r.doc_id: r.score for r in score_quality(features, fit_discriminant(features, train)).collect()}
    held_out = [r for r in rows if r[0] % 4 == 0]
    assert np.mean([(toxic[i] >= 0.5) == t for i, _, _, t in held_out]) > 0.97
    assert np.mean([(good[i] >= 0.5) == q for i, _, q, _ in held_out]) > 0.97
    assert all(0 <= s[i] <= 1 for s in (toxic, good) for i in (900, 901))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    path = os.environ["TOKENIZER_DIR"]
    features = document_statistics(none)
    for df in (near_duplicate_groups(none), remove_repeats(none), benchmark_leaks(none, items),
               encode_pieces(none, f"{path}/piece_bpe_32k.model"),
               read_token_files(write_token_files(none, f"{path}/byte_bpe_50k.json")),
               score_toxicity(none, learn_lexicon(none, labels)), score_quality(features, fit_discriminant(features, labels))):
        assert df.count() == 0
