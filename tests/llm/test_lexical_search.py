import math
import random
import re
from collections import Counter

from ledgerline.llm import lexical_search as module
from ledgerline.llm.lexical_search import search_documents, share_sums

DOCS = "doc_id long, text string, size int, terms string, rank int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, k):
    held = {d: Counter(terms(t)) for d, t in docs.items() if terms(t)}
    n, length = len(held), sum(c.total() for c in held.values())
    spread = Counter(t for c in held.values() for t in c)
    out = []
    for item, text in items.items():
        scores = []
        for doc, c in held.items():
            m = 25 + 75 * c.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * spread[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            if score:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_best_documents_match_plain_sums(spark, monkeypatch):
    monkeypatch.setattr(module, "QUERIES_TOGETHER", 7)
    monkeypatch.setattr(module, "DOCS_TOGETHER", 16)
    pick = random.Random(5)
    words = ["Été", "THE", "the", "and", "x1", "naïve", "日本", *[f"w{i}" for i in range(40)]]
    text = lambda n: "".join(pick.choice(words) + pick.choice(" .,-\n") for _ in range(n))
    docs = {i: text(pick.choice((0, 1, 5, 30))) for i in range(300)}
    docs |= {300: None, 301: "", 302: "...", 303: docs[5], 304: docs[5], 305: "the " * 50_000}
    items = {i: text(12) for i in range(20)} | {20: "unheard of", 21: ""}
    rows = spark.createDataFrame([(d, t, 1, "x", 2) for d, t in docs.items()], DOCS).repartition(3)
    asked = spark.createDataFrame([(i, t, 7) for i, t in items.items()] * 2 + [(22, None, 7)], "item_id long, text string, rank int")
    assert sorted(map(tuple, search_documents(rows, asked, k=4).collect())) == expected(docs, items, 4)


def test_empty_tables_match_nothing(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0


def test_shared_sums_add_up_to_the_queries():
    pick = random.Random(1)
    queries = [Counter(pick.choices(range(12), k=9)) for _ in range(30)]
    plan = share_sums(queries)
    sums = [Counter([term]) for term in plan.leaves]
    for a, b in plan.pairs:
        sums.append(sums[a] + sums[b])
    assert [sum((sums[s] for s in q), Counter()) for q in plan.queries] == queries
    assert sum(map(len, plan.queries)) + 2 * len(plan.pairs) < sum(c.total() for c in queries)
