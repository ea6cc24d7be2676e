"""Text quality from document statistics: a regularised quadratic discriminant.

Each text is reduced to a few statistics (:data:`FEATURES`). For good and poor
texts alike, the statistics are taken as normally distributed with a covariance
of their own, shrunk towards its diagonal. The score compares the two densities,
whose Mahalanobis distances come from Cholesky factors that are computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import own_columns
from ledgerline.llm.textscan import StringHasher, TextSlice, lower_ascii, text_slices, word_spans

FEATURES = ["words", "word_length", "capitals", "digits", "stops", "marks", "symbols", "bars", "lines",
            "distinct_words", "same_as_last", "same_as_before_last", "distinct_pairs", "marked_words"]
SHRINKAGE = 0.1


def _members(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


_CLASSES = {"capitals": _members(bytes(range(65, 91))), "digits": _members(b"0123456789"), "stops": _members(b".,;:"),
            "marks": _members(b"!?"), "symbols": _members(b"#$%&*+=@^~<>{}\\_/"), "bars": _members(b"|"),
            "lines": _members(b"\n")}


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[bounds])


def _distinct(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return np.bincount(rows[new], minlength=n)


def statistics(part: TextSlice) -> np.ndarray:
    """One row of :data:`FEATURES` per text, on scales on which texts spread evenly.

    Counts become logarithms and shares become square roots. Texts without words have zeros.
    """
    n = len(part.offsets) - 1
    size = np.maximum(np.diff(part.offsets), 1)
    starts, ends, first = word_spans(part.data, part.offsets)
    words = np.diff(first)
    rows = np.repeat(np.arange(n), words)
    hashes = StringHasher(lower_ascii(part.data)).spans(starts, ends)
    some = np.maximum(words, 1)
    out = {name: np.sqrt(_per_row(member[part.data], part.offsets) / size) for name, member in _CLASSES.items()}
    out["words"] = np.log1p(words)
    out["word_length"] = np.log1p(_per_row(np.ones(len(part.data), bool), part.offsets) / some)
    # Long texts repeat more words; the share is taken against the root of the length.
    out["distinct_words"] = np.log((_distinct(hashes, rows, n) + 1) / (some + 1)) / np.log(some + 2)
    for back, name in ((1, "same_as_last"), (2, "same_as_before_last")):
        same = np.zeros(len(hashes), bool)
        same[back:] = (hashes[back:] == hashes[:-back]) & (rows[back:] == rows[:-back])
        out[name] = np.sqrt(_per_row(same, first) / some)
    pairs = hashes[:-1] * np.uint64(3) + hashes[1:]
    inner = rows[1:] == rows[:-1]
    out["distinct_pairs"] = np.sqrt(1 - np.minimum(1, (_distinct(pairs[inner], rows[:-1][inner], n) + 1) / some))
    last = part.data[ends - 1] if len(ends) else part.data[:0]
    odd = _CLASSES["marks"][last] | _CLASSES["symbols"][last] | _CLASSES["bars"][last]
    out["marked_words"] = np.sqrt(_per_row(odd, first) / some)
    return np.column_stack([np.where(words > 0, out[name], 0.0) for name in FEATURES])


def _stated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column("text")):
            x = statistics(part)
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(FEATURES))
            yield pa.record_batch([
                batch.column("doc_id").slice(part.first, part.last - part.first),
                pa.ListArray.from_arrays(ends, pa.array(x.ravel()))], names=["doc_id", "features"])


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``features`` of every text, an array in the order of :data:`FEATURES`."""
    return own_columns(docs, "doc_id", "text").mapInArrow(_stated, "doc_id long, features array<double>")


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per class: number of rows, sums and sums of products, of one partition."""
    sums = np.zeros((2, len(FEATURES) + 1, len(FEATURES) + 1))
    for batch in batches:
        x = np.column_stack([np.ones(batch.num_rows), _matrix(batch)])
        label = batch.column("quality").to_numpy()
        for k in (0, 1):
            sums[k] += x[label == k].T @ x[label == k]
    size = sums[0].size
    yield pa.record_batch([pa.array(np.repeat([0, 1], size), pa.int32()), pa.array(np.tile(np.arange(size), 2)),
                           pa.array(sums.ravel())], names=["quality", "cell", "value"])


@dataclass(frozen=True)
class Discriminant:
    """Means, inverse Cholesky factors and log priors less log determinants, for poor and good texts."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability that each row comes from a good text."""
        poor, good = (c - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1)
                      for m, f, c in zip(self.means, self.factors, self.constants))
        return 1 / (1 + np.exp(np.clip(poor - good, -500, 500)))


def fit_discriminant(features: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit on all rows of ``features`` (see :func:`document_statistics`) with a label ``quality`` of 0 or 1.

    Each task sends back sums only. A class without rows takes the other's distribution, which makes
    all scores equal to the classes' shares.
    """
    known = features.join(own_columns(labels, "doc_id", "quality").where("quality in (0, 1)"), "doc_id")
    cells = (known.select("features", "quality").mapInArrow(_moments, "quality int, cell long, value double")
             .groupBy("quality", "cell").agg(F.sum("value").alias("value")).collect())
    side = len(FEATURES) + 1
    sums = np.zeros((2, side * side))
    for row in cells:
        sums[row.quality, row.cell] = row.value
    sums = sums.reshape(2, side, side)
    count = sums[:, 0, 0].copy()
    for k in (0, 1):
        if not count[k]:
            sums[k] = sums[1 - k]
    total = sums.sum(axis=0)
    n = max(total[0, 0], 1.0)
    spread = np.diag(total)[1:] / n - (total[0, 1:] / n) ** 2
    means, factors, constants = [], [], []
    for k in (0, 1):
        size = max(sums[k, 0, 0], 1.0)
        mean = sums[k, 0, 1:] / size
        covariance = sums[k, 1:, 1:] / size - np.outer(mean, mean)
        # Towards the diagonal, with a floor from all texts for statistics that are constant in a class.
        diagonal = np.diag(np.maximum(np.diag(covariance), 0) + 0.05 * np.maximum(spread, 0) + 1e-6)
        covariance = (1 - shrinkage) * covariance + shrinkage * diagonal
        covariance += np.diag(0.02 * np.maximum(spread, 0) + 1e-6)
        lower = np.linalg.cholesky(covariance)
        means.append(mean), factors.append(np.linalg.inv(lower))
        constants.append(np.log((count[k] + 1) / (count.sum() + 2)) - np.log(np.diag(lower)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(constants))


def score_quality(features: DataFrame, model: Discriminant) -> DataFrame:
    """``doc_id`` and ``score``: 0 to 1, higher for texts that are likelier good.

    Empty and null texts have a score too, that of a text without words.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), pa.array(model.scores(_matrix(batch)))],
                                  names=["doc_id", "score"])
    return features.mapInArrow(scored, "doc_id long, score double")
