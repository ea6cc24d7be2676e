import random
import re
from collections import Counter

import pytest

from ledgerline.llm.quality_rules import estimate_votes, judge_quality, text_measures

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, n_words int, words string, votes int, rest string"


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines), len(lines) - len(set(lines)),
            len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}),
            len(re.findall("[A-Z]", text)), len(re.findall("[A-Za-z]", text)), len(re.findall("[0-9]", text)),
            len(re.findall(r"[!-/:-@\[-`{-~]", text)))


def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x", 2, "y") for i, t in enumerate(texts)], DOCS)


def test_measures_match_plain_counts(spark):
    pick = random.Random(3)
    texts = [None, "", " \t\n", "a", "a b c d", "a b c d e", "a b c d e f a b c d e", "a " * 30, "x\x1cy\x85z 12%",
             "one line\none line\r\none line\n\n\n", "a b c d a b c d a b c d a", "word " * 60_000]
    texts += ["".join(pick.choice("aB|é1.") + pick.choice(["", " ", "\n"]) for _ in range(60)) for _ in range(40)]
    got = text_measures(docs(spark, texts)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals",
        "n_letters", "n_digits", "n_marks").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == dict(enumerate(map(measures, texts)))


def test_reliable_rules_are_told_from_random_ones():
    """Votes drawn from known accuracies: 95, 85 and 50 per cent."""
    pick, votes, truth = random.Random(2), [], []
    for _ in range(4000):
        good = pick.random() < 0.8
        truth.append(good)
        votes.append(tuple((1 if good == (pick.random() < p) else -1) if pick.random() < 0.9 else 0
                           for p in (0.95, 0.85, 0.85, 0.5)))
    model = estimate_votes(sorted(Counter(votes).items()))
    strength = [w[2] - w[0] for w in model.votes]
    assert strength[0] > strength[1] > 4 * strength[3] and strength[2] > 4 * strength[3]
    right = sum((model.prior + sum(w[v + 1] for w, v in zip(model.votes, vs)) > 0) == t for vs, t in zip(votes, truth))
    assert right > 0.93 * len(truth)


def test_junk_goes_and_prose_stays(spark):
    pick = random.Random(4)
    word = lambda: "".join(pick.choices("etaoinshrd", k=pick.randint(2, 8)))
    prose = [" ".join(f"{' '.join(word() for _ in range(12)).capitalize()}." for _ in range(8)) for _ in range(60)]
    junk = [" ".join(word().upper() + "!!*$" for _ in range(60)) for _ in range(15)]
    kept = {r.doc_id: r.kept for r in judge_quality(docs(spark, prose + junk + [None])).collect()}
    assert all(kept[i] for i in range(60)) and not any(kept[i] for i in range(60, 75)) and len(kept) == 76


def test_no_documents_give_no_verdicts(spark):
    assert judge_quality(docs(spark, ["a"]).limit(0)).count() == 0
    assert judge_quality(docs(spark, ["a"])).count() == 1


def test_the_verdicts_use_no_python_on_the_executors(spark, capsys):
    text_measures(docs(spark, ["a"])).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


@pytest.mark.parametrize("patterns", [[], [((1, 0), 5)]])
def test_votes_of_few_patterns(patterns):
    assert estimate_votes(patterns).prior >= 0
