"""Rank all documents for many text queries at once, sharing what the queries have in common.

A document's score for a query is the sum of a part for each of its terms. Queries
of one set share terms, and often the same pairs and runs of terms. So the sums are
not taken query by query: first, the pair of summands that most queries hold is
found and becomes a summand of its own, again and again, until no pair is shared.
This gives a graph in which each shared sum has two parts and each query a few.
For a block of documents, every shared sum is then computed once for all of them.

Texts are read once. What is kept of them are the counts of the queries' terms,
from which the statistics of the whole collection and then the scores are taken.
Each task keeps only its best documents for each query.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import own_columns
from ledgerline.llm.textscan import NOT_TERM, StringHasher, lower_ascii, text_slices, word_spans
from ledgerline.session import work_root

QUERIES_TOGETHER = 256
DOCS_TOGETHER = 512


def _term_codes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """By slices of a text column: the first row, its terms' hashes, and where each row's terms start."""
    for part in text_slices(column):
        data = lower_ascii(part.data)
        starts, ends, first = word_spans(data, part.offsets, NOT_TERM)
        yield part.first, StringHasher(data).spans(starts, ends), first


@dataclass(frozen=True)
class SharedSums:
    """How to add up the queries' scores. Summands are numbered: first ``leaves``
    (numbers of terms), then for each of ``pairs`` the sum of two earlier summands.
    ``queries`` has the summands of each query."""

    leaves: list[int]
    pairs: list[tuple[int, int]]
    queries: list[list[int]]


def share_sums(queries: list[Counter]) -> SharedSums:
    """Find the sums that queries share. A query counts how often it has each term."""
    # The second occurrence of a term in a query is a summand of its own, and so on.
    leaves: dict[tuple[int, int], int] = {}
    held = [{leaves.setdefault((term, k), len(leaves)) for term, n in q.items() for k in range(n)} for q in queries]
    holders: dict[tuple[int, int], set[int]] = defaultdict(set)
    for query, summands in enumerate(held):
        for pair in combinations(sorted(summands), 2):
            holders[pair].add(query)
    waiting = [(-len(found), pair) for pair, found in holders.items() if len(found) > 1]
    heapq.heapify(waiting)
    pairs: list[tuple[int, int]] = []
    while waiting:
        shared, pair = heapq.heappop(waiting)
        found = holders[pair]
        if len(found) != -shared:  # some queries have used up one of the two since
            if len(found) > 1:
                heapq.heappush(waiting, (-len(found), pair))
            continue
        new = len(leaves) + len(pairs)
        pairs.append(pair)
        grown = set()
        for query in list(found):
            for gone in pair:
                held[query].remove(gone)
                for other in held[query] | (set(pair) - {gone}):
                    holders[min(gone, other), max(gone, other)].discard(query)
            for other in held[query]:
                holders[other, new].add(query)
                grown.add((other, new))
            held[query].add(new)
        for pair in sorted(grown):
            if len(holders[pair]) > 1:
                heapq.heappush(waiting, (-len(holders[pair]), pair))
    return SharedSums([term for term, _ in leaves], pairs, [sorted(q) for q in held])


def _count_terms(vocabulary: np.ndarray):
    """For each document with terms: their number, and the places and counts of those in ``vocabulary``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for start, codes, first in _term_codes(batch.column("text")):
                sizes = np.diff(first)
                place = np.searchsorted(vocabulary, codes)
                known = np.flatnonzero(np.append(vocabulary, np.uint64(0))[place] == codes) if len(vocabulary) else []
                row = np.repeat(np.arange(len(sizes)), sizes)
                both, n = np.unique(row[known] * np.int64(len(vocabulary) or 1) + place[known], return_counts=True)
                owner, term = np.divmod(both, len(vocabulary) or 1)
                some = np.flatnonzero(sizes)
                bounds = pa.array(np.append(np.searchsorted(owner, some), len(owner)).astype(np.int32))
                yield pa.record_batch({
                    "doc_id": ids.take(pa.array(start + some)), "size": pa.array(sizes[some].astype(np.int64)),
                    "terms": pa.ListArray.from_arrays(bounds, pa.array(term.astype(np.int32))),
                    "counts": pa.ListArray.from_arrays(bounds, pa.array(n.astype(np.int32)))})
    return counted


def _holders(terms: int):
    """How many of a task's documents hold each term."""
    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=terms)
        some = np.flatnonzero(total)
        yield pa.record_batch({"term": pa.array(some.astype(np.int32)), "docs": pa.array(total[some])})
    return holders


def _best(query: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int):
    """The ``k`` best of each query, ties to the smaller doc_id."""
    order = np.lexsort((doc, -score, query))
    query, doc, score = query[order], doc[order], score[order]
    stay = np.ones(len(query), bool)
    stay[k:] = query[k:] != query[:-k]
    return query[stay], doc[stay], score[stay]


def _ranked(plans: list[SharedSums], weights: np.ndarray, docs: int, terms: int, k: int):
    def scores(plan: SharedSums, parts: np.ndarray) -> np.ndarray:
        sums = np.empty((len(plan.leaves) + len(plan.pairs), parts.shape[1]), np.int64)
        sums[:len(plan.leaves)] = parts[plan.leaves]
        for at, (a, b) in enumerate(plan.pairs, len(plan.leaves)):
            np.add(sums[a], sums[b], out=sums[at])
        return np.stack([sums[q].sum(axis=0) for q in plan.queries])

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = (np.empty(0, np.int64),) * 3
        least = np.zeros(sum(len(p.queries) for p in plans), np.int64)  # scores below can't be among the best
        for whole in batches:
            for start in range(0, whole.num_rows, DOCS_TOGETHER):
                batch = whole.slice(start, DOCS_TOGETHER)
                size = batch.column("size").to_numpy()
                held = batch.column("terms").flatten().to_numpy()
                n = batch.column("counts").flatten().to_numpy().astype(np.int64)
                doc = np.repeat(np.arange(len(size)), batch.column("terms").value_lengths().to_numpy())
                length = 25 + 75 * size * docs // terms
                parts = np.zeros((len(weights), len(size)), np.int64)
                parts[held, doc] = weights[held] * (1_000_000_000 * n // (1000 * n + 8 * length[doc]))
                found, first = [best], 0
                for plan in plans:
                    score = scores(plan, parts)
                    query, column = np.nonzero((score > 0) & (score >= least[first:first + len(score), None]))
                    found.append((query + first, batch.column("doc_id").to_numpy()[column], score[query, column]))
                    first += len(score)
                best = _best(*map(np.concatenate, zip(*found)), k)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(least)) == k)
                least[full] = best[2][np.searchsorted(best[0], full, "right") - 1]
        yield pa.record_batch({"query": pa.array(best[0].astype(np.int32)), "doc_id": pa.array(best[1]),
                               "score": pa.array(best[2])})
    return ranked


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each item's text best.

    ``docs`` has ``doc_id`` (unique, long) and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. Terms are runs of ASCII letters and digits
    and of characters beyond ASCII; A-Z count as a-z. Rare terms weigh more, further
    occurrences in a document add less and less, and long documents are marked down.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` (long), the best
    first, ties to the smaller doc_id; only scores above 0 count. Null and empty texts
    match nothing. Equal item rows count once; different texts of one item are one
    query. Items are a set of queries that fits in the driver's memory; there is no
    limit to the documents.
    """
    work_root(docs.sparkSession)
    queries: dict = defaultdict(list)
    for row in own_columns(items, "item_id", "text").where("text is not null").distinct().collect():
        queries[row["item_id"]].append(row["text"])
    names = sorted(queries, key=lambda name: (name is None, name))
    codes = [np.concatenate([c for _, c, _ in _term_codes(pa.array(sorted(queries[n])))]) for n in names]
    vocabulary = np.unique(np.concatenate([*codes, np.empty(0, np.uint64)]))
    counters = [Counter(np.searchsorted(vocabulary, c).tolist()) for c in codes]
    plans = [share_sums(counters[i:i + QUERIES_TOGETHER]) for i in range(0, len(names), QUERIES_TOGETHER)]

    counted = own_columns(docs, "doc_id", "text").mapInArrow(
        _count_terms(vocabulary), "doc_id long, size long, terms array<int>, counts array<int>").checkpoint()
    n_docs, n_terms = counted.agg(F.count("size"), F.coalesce(F.sum("size"), F.lit(1))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    holders = counted.mapInArrow(_holders(len(vocabulary)), "term int, docs long")
    for term, found in holders.groupBy("term").agg(F.sum("docs")).collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found + 1)))

    best = counted.mapInArrow(_ranked(plans, weights, n_docs, n_terms, k), "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    known = docs.sparkSession.createDataFrame(
        list(enumerate(names)), f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
    return ranked.join(known, "query").select("item_id", "rank", "doc_id", "score")
