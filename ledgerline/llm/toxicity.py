"""Toxicity scores from a weighted lexicon.

Texts are folded first: letters of other scripts that look like Latin ones, and
digits and signs that stand in for letters, become those letters. The lexicon
holds word beginnings with weights; an Aho-Corasick automaton finds them all in
one pass. Exception phrases take back the matches that they cover. The weight
found is set against the text's length.

Lexicon, exceptions and scale are learned from labelled documents, in any language that
these cover. An exception is a pair of words, one of them in the lexicon, that clean
texts use and toxic ones hardly do.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import own_columns
from ledgerline.session import work_root

TRAINING_DOCUMENTS = 20_000

_LEAST_EVIDENCE = 30.0  # log-likelihood ratio; chance reaches it once in 2e7 tries
_LEAST_EXCUSES = 5  # clean texts with a pair of words that is an exception
_BEGINNINGS = range(3, 13)

# Cyrillic, then Greek letters that look like the Latin ones below them.
_LOOKALIKES = str.maketrans("аеорсухіјѕкмтвн" + "οανιρτυκε", "aeopcyxijskmtbh" + "oaviptuke")
# Digits and signs written in place of letters.
_STAND_INS = str.maketrans("013457@$", "oieastas")
_FOLDED = (_LOOKALIKES | _STAND_INS | {0xFF41 + i: 97 + i for i in range(26)}
           | {ord(c): " " for c in "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~¡¿«»„“”…–—"}
           | dict.fromkeys((0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF)))


def fold(text: str) -> str:
    """Words in lower case without disguise, with one space before and after each."""
    return f" {' '.join(text.lower().translate(_FOLDED).split())} "


def _word_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch, in how many toxic and clean texts each word beginning occurs."""
    for batch in batches:
        counts = Counter(), Counter()
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = set(fold(text or "").split())
            counts[toxic].update({w[:n] for w in words for n in _BEGINNINGS if n <= len(w)})
        clean, toxic = counts
        entries = list(clean.keys() | toxic.keys())
        yield pa.record_batch([pa.array(entries, pa.string()), pa.array([toxic[e] for e in entries], pa.int64()),
                               pa.array([clean[e] for e in entries], pa.int64())], names=["entry", "toxic", "clean"])


@dataclass(frozen=True)
class Lexicon:
    """Word beginnings with weights, phrases that excuse them, and the scale of the score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    scale: tuple[float, float, float] = (-3.0, 3.0, -0.5)  # constant, weight found, text length

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(f" {entry}", (len(entry), weight))
        for phrase in self.exceptions:
            words = fold(phrase)
            found.add_word(words, (len(words) - 2, None))
        found.make_automaton()
        return found

    def score(self, weight: float, words: int) -> float:
        constant, by_weight, by_length = self.scale
        return 1 / (1 + exp(-max(-500.0, constant + by_weight * log1p(weight) + by_length * log1p(words))))


def weigh(automaton, text: str | None) -> tuple[float, int]:
    """The weight of all lexicon words of a text, each counted twice at most, and its number of words."""
    folded = fold(text or "")
    words = folded.count(" ") - 1 if len(folded) > 2 else 0
    if not len(automaton):
        return 0.0, words
    best: dict[int, tuple[float, int]] = {}  # weight and end of the match, by where a word starts
    excused: list[tuple[int, int]] = []
    for end, (size, weight) in automaton.iter(folded):
        if weight is None:
            excused.append((end - size, end))
        else:
            start = end - size + 1
            best[start] = max(best.get(start, (0.0, 0)), (weight, end + 1))
    for start, end in excused:
        for at in [at for at in best if start <= at <= end]:
            del best[at]
    uses = Counter((folded[start:end], weight) for start, (weight, end) in best.items())
    return sum(weight * min(n, 2) for (_, weight), n in uses.items()), words


def _chosen(rows: list, toxic: int, clean: int) -> dict[str, float]:
    """Weights of the word beginnings that stand out.

    If a longer beginning occurs in as good as all the same toxic texts, it stands
    for the shorter one; one that only narrows another down is left out.
    """
    counts = {r.entry: r.toxic for r in rows}
    vague = {e[:n] for e, c in counts.items() for n in range(_BEGINNINGS.start, len(e))
             if c >= 0.95 * counts.get(e[:n], c + c)}
    rows = [r for r in rows if r.entry not in vague]
    weights = {r.entry: log((r.toxic + 0.5) / (toxic + 1)) - log((r.clean + 0.5) / (clean + 1)) for r in rows}
    return {e: w for e, w in weights.items()
            if all(weights.get(e[:n], -1e9) < w - 1.0 for n in range(_BEGINNINGS.start, len(e)))}


def _word_pairs(lexicon: Lexicon):
    """Per batch, in how many toxic and clean texts each pair of words with a lexicon word occurs."""
    def word_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(), Counter()
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = fold(text or "").split()
                listed = [any(w[:n] in lexicon.weights for n in _BEGINNINGS if n <= len(w)) for w in words]
                counts[toxic].update({f"{a} {b}" for a, b, x, y in zip(words, words[1:], listed, listed[1:]) if x or y})
            clean, toxic = counts
            pairs = list(clean.keys() | toxic.keys())
            yield pa.record_batch([pa.array(pairs, pa.string()), pa.array([toxic[p] for p in pairs], pa.int64()),
                                   pa.array([clean[p] for p in pairs], pa.int64())], names=["pair", "toxic", "clean"])
    return word_pairs


def _fitted_scale(found: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression of the label on the weight found and the length, with a light penalty.

    Length can only count against toxicity. Where toxic texts happen to be the longer
    ones, it is left out, or any very long text would pass for toxic.
    """
    def fitted(x: np.ndarray) -> np.ndarray:
        penalty = np.array([1e-6, 0.1, 0.1])[:x.shape[1]]
        beta = np.zeros(x.shape[1])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
            step = np.linalg.solve(hessian, x.T @ (toxic - p) - penalty * beta)
            beta += step
            if np.abs(step).max() < 1e-6:
                break
        return beta

    x = np.column_stack([np.ones(len(found)), np.log1p(found)])
    beta = fitted(x)
    return tuple(beta.tolist()) if beta[2] <= 0 else (*fitted(x[:, :2]).tolist(), 0.0)


def learn_lexicon(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> Lexicon:
    """Learn from ``docs`` (``doc_id``, ``text``) and their ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most about ``max_documents`` labelled documents are used, chosen by a hash of
    their id; equal texts count once. Rows with a null label are left out. If a
    class is missing, the lexicon is empty.
    """
    work_root(docs.sparkSession)
    labels = own_columns(labels, "doc_id", "toxic").where("toxic in (0, 1)")
    share = min(1.0, max_documents / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = (own_columns(docs, "doc_id", "text").join(chosen, "doc_id")
              .groupBy(F.xxhash64("text").alias("copy"))
              .agg(F.min(F.struct("doc_id", "text", "toxic")).alias("one")).select("one.*").checkpoint())
    sizes = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Lexicon({})
    share = F.lit(toxic / (toxic + clean))
    n = F.col("toxic") + F.col("clean")

    def part(count, expected):
        return F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)

    rows = (sample.select("text", "toxic").mapInArrow(_word_beginnings, "entry string, toxic long, clean long")
            .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .where(F.col("toxic") * clean > 4 * F.col("clean") * toxic)
            .withColumn("evidence", 2 * (part(F.col("toxic"), share * n) + part(F.col("clean"), (1 - share) * n)))
            .where(F.col("evidence") >= _LEAST_EVIDENCE)
            .collect())  # their number is bounded by that of the training documents
    lexicon = Lexicon(_chosen(rows, toxic, clean))
    excused = (sample.select("text", "toxic").mapInArrow(_word_pairs(lexicon), "pair string, toxic long, clean long")
               .groupBy("pair").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
               .where((F.col("clean") >= _LEAST_EXCUSES) & (F.col("toxic") / toxic < 0.1 * F.col("clean") / clean)).collect())
    lexicon = Lexicon(lexicon.weights, tuple(sorted(r.pair for r in excused)))
    weighed = sample.mapInArrow(_weighing(lexicon), _SCORED + ", toxic int").select("weight", "words", "toxic")
    found = np.array(weighed.collect(), float).reshape(-1, 3)
    return Lexicon(lexicon.weights, lexicon.exceptions, _fitted_scale(found[:, :2], found[:, 2]))


_SCORED = "doc_id long, score double, weight double, words long"


def _weighing(lexicon: Lexicon):
    def weighing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = [weigh(automaton, text.as_py()) for text in batch.column("text")]
            columns = [batch.column("doc_id"), pa.array([lexicon.score(*f) for f in found], pa.float64()),
                       pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], pa.int64())]
            names = ["doc_id", "score", "weight", "words"]
            if "toxic" in batch.schema.names:
                columns.append(batch.column("toxic").cast(pa.int32())), names.append("toxic")
            yield pa.record_batch(columns, names=names)
    return weighing


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score whole texts: ``doc_id``, ``score`` (0 to 1), ``weight`` found and ``words``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text is scored as one without lexicon words.
    """
    return own_columns(docs, "doc_id", "text").mapInArrow(_weighing(lexicon), _SCORED)


def without_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents whose score reaches the threshold."""
    clean = score_toxicity(docs, lexicon).where(F.col("score") < threshold).select("doc_id")
    return docs.join(clean, "doc_id", "left_semi")
