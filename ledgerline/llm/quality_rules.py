"""Keep or drop documents by rules that vote, weighted by how reliable each turns out to be.

Each rule looks at one figure of a text and votes for good, for bad, or abstains.
No rule has to be right, and none can drop a document alone. How often each is
right is estimated from all documents without labels: expectation-maximisation
alternates between the probability that a text is good, given the votes, and how
each rule votes on good and on bad texts. As documents with equal votes are alike
to it, it runs on the counts of vote patterns, at most three to the power of the
number of rules. A document is kept if it is good with a probability of a half or more.

Everything that touches documents is a Spark SQL expression.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import work_root

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5


def _count_of(characters: str) -> Column:
    return (F.length("rest") - F.length(F.translate("rest", characters, ""))).cast("long")


def _once(value: Column) -> Column:
    """Compute a value before what reads it: lambdas would compute it again for each element."""
    return F.explode(F.array(value))


def _words_in_repeats(repeats: str) -> Column:
    """Words covered by windows that start at the given ascending places."""
    steps = F.transform(repeats, lambda at, i: F.coalesce(
        F.least(F.get(repeats, i + 1) - at, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step).cast("long")


def text_measures(docs: DataFrame) -> DataFrame:
    """Figures of each whole text, which the rules look at.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words stand
    between ASCII white space; a null text has none. All figures are counts (long):

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``),
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier line),
    ``n_repeat_words`` (words in five-word windows that occur twice or more in the
    text, the first occurrence included), ``n_capitals`` (A-Z), ``n_letters`` (A-Z and
    a-z), ``n_digits``, ``n_marks`` (ASCII punctuation and symbols), ``n_stops`` (``.``, ``?`` and others that end a sentence) and
    ``n_exclamations``. Windows are told apart by 64-bit hashes.
    """
    # What is left without white space and a-z is short, so the other characters are cheap to count.
    counted = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .select("doc_id", "text", _once(F.translate("text", SPACE, "")).alias("solid"))
               .select("doc_id", "text", F.length("solid").cast("long").alias("word_chars"),
                       _once(F.translate("solid", string.ascii_lowercase, "")).alias("rest")))
    capitals = _count_of(string.ascii_uppercase)
    counted = counted.select(
        "doc_id", "word_chars", _count_of(SYMBOLS).alias("n_symbols"), capitals.alias("n_capitals"),
        (F.col("word_chars") - F.length("rest") + capitals).alias("n_letters"),
        _count_of(string.digits).alias("n_digits"), _count_of(string.punctuation).alias("n_marks"),
        _count_of(".?。？").alias("n_stops"), _count_of("!！").alias("n_exclamations"),
        F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        _once(F.array_remove(F.split("text", r"[\x20\x09-\x0D]+", -1), "")).alias("words"))
    figures = [c for c in counted.columns if c not in ("lines", "words")]
    counted = counted.select(
        *figures, F.size("words").cast("long").alias("n_words"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _once(F.transform("words", lambda word: F.xxhash64(word))).alias("codes"))
    figures += ["n_words", "n_lines", "n_dup_lines"]
    # The last four places start no whole window; they are cut off afterwards.
    windows = F.transform("codes", lambda code, i: F.xxhash64(
        code, *[F.get("codes", i + k) for k in range(1, WINDOW_WORDS)]))
    counted = counted.select(*figures, _once(windows).alias("windows")).select(
        *figures, _once(F.slice("windows", 1, F.greatest(F.size("windows") - WINDOW_WORDS + 1, F.lit(0)))).alias("windows"))
    # Only texts that repeat a window need to know where.
    placed = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
        F.transform("windows", lambda code, i: F.struct(code.alias("code"), i.alias("at")))))
    counted = counted.select(*figures, _once(placed).alias("placed"))
    repeats = F.sort_array(F.transform(
        F.filter("placed", lambda w, i: F.coalesce(w["code"] == F.get("placed", i + 1)["code"], F.lit(False))
                 | F.when(i > 0, w["code"] == F.get("placed", i - 1)["code"]).otherwise(F.lit(False))),
        lambda w: w["at"]))
    counted = counted.select(*figures, _once(repeats).alias("repeats"))
    return counted.select(*figures, F.coalesce(_words_in_repeats("repeats"), F.lit(0)).cast("long").alias("n_repeat_words"))


@dataclass(frozen=True)
class Rule:
    """Votes for bad where ``bad`` holds, else for good where ``good`` does, else abstains.
    Both are SQL conditions on the figures of :func:`text_measures`."""

    name: str
    bad: str
    good: str


RULES = (
    Rule("symbols", "10 * n_symbols > n_words", "n_symbols = 0"),
    Rule("word length", "word_chars < 3 * n_words OR word_chars > 12 * n_words",
         "word_chars BETWEEN 4 * n_words AND 9 * n_words"),
    Rule("marks", "100 * n_marks > 8 * word_chars", "100 * n_marks < 5 * word_chars"),
    Rule("capitals", "10 * n_capitals > 4 * n_letters", "10 * n_capitals < n_letters"),
    Rule("repeated lines", "10 * n_dup_lines > 3 * n_lines", "n_lines > 1 AND n_dup_lines = 0"),
    Rule("repeated words", "10 * n_repeat_words > n_words", "n_words >= 20 AND n_repeat_words = 0"),
    Rule("exclamations", "10 * n_exclamations > n_words", "50 * n_exclamations < n_words"),
    Rule("sentences", "80 * n_stops < n_words OR 2 * n_stops > n_words", "n_words BETWEEN 4 * n_stops AND 40 * n_stops"),
    Rule("digits", "4 * n_digits > word_chars", "50 * n_digits < word_chars"),
    Rule("length", "n_words < 20", "n_words >= 50"),
)


@dataclass(frozen=True)
class VoteModel:
    """The log odds of good before any vote, and what each rule's vote adds: for bad, none and good."""

    prior: float
    votes: tuple[tuple[float, float, float], ...]


def estimate_votes(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 200) -> VoteModel:
    """How far to trust each rule, from how often each pattern of votes occurs.

    A pattern has a vote of -1 (bad), 0 or 1 (good) for each rule. The first guess
    is the share of good votes. An abstention adds nothing, and a vote
    never counts against its own direction: a rule that is right no more often
    than chance is ignored.
    """
    width = len(patterns[0][0]) if patterns else 0
    good = [(1 + v.count(1)) / (2 + v.count(1) + v.count(-1)) for v, _ in patterns]
    model = VoteModel(0.0, ((0.0, 0.0, 0.0),) * width)
    for _ in range(rounds):
        mass = [1.0 + sum(n * p for p, (_, n) in zip(good, patterns)),
                1.0 + sum(n * (1 - p) for p, (_, n) in zip(good, patterns))]
        added = []
        for rule in range(width):
            seen = [[1.0] * 3, [1.0] * 3]  # as if each vote had been seen once on each side
            for p, (votes, n) in zip(good, patterns):
                seen[0][votes[rule] + 1] += n * p
                seen[1][votes[rule] + 1] += n * (1 - p)
            odds = [math.log(a / (mass[0] + 2) * (mass[1] + 2) / b) for a, b in zip(*seen)]
            added.append((min(odds[0], 0.0), 0.0, max(odds[2], 0.0)))
        before, model = model, VoteModel(math.log(mass[0] / mass[1]), tuple(added))
        good = [1 / (1 + math.exp(-max(-700.0, model.prior + sum(w[v + 1] for w, v in zip(model.votes, votes)))))
                for votes, _ in patterns]
        if abs(before.prior - model.prior) < 1e-9:
            break
    return model


def _votes(rules: tuple[Rule, ...]) -> list[Column]:
    return [F.when(F.expr(r.bad), -1).when(F.expr(r.good), 1).otherwise(0) for r in rules]


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The probability that each document is good, and whether it is kept.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns the
    columns of :func:`text_measures`, ``votes`` (in the order of ``rules``),
    ``probability`` and ``kept``. Null and empty texts are judged like others, by
    figures of 0. An empty table gives no rows.
    """
    work_root(docs.sparkSession)
    # The texts are read once; the figures are small.
    voted = text_measures(docs).withColumn("votes", F.array(*_votes(rules))).checkpoint()
    counts = voted.groupBy("votes").count().collect()
    model = estimate_votes(sorted((tuple(r["votes"]), r["count"]) for r in counts))
    added = [F.get(F.array(*map(F.lit, weights)), F.get("votes", F.lit(i)) + 1) for i, weights in enumerate(model.votes)]
    probability = 1 / (1 + F.exp(-reduce(add, added, F.lit(model.prior))))
    return voted.withColumn("probability", probability).withColumn("kept", F.col("probability") >= 0.5)
