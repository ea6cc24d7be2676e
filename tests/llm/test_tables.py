"""Operators on vectors, pages and URLs, against brute force on rows that the tests build."""

import hashlib
import io

import numpy as np

from ledgerline.llm import neighbours
from ledgerline.llm.neighbours import nearest_neighbours
from ledgerline.llm.url_rules import judge_urls
from ledgerline.llm.warc import read_archives, records_in_range, write_archives


def test_neighbours_reach_the_recall_of_brute_force(spark):
    rng = np.random.default_rng(2)
    x = np.round(rng.standard_normal((3000, 16)), 3)
    x[100:400] = x[50]  # one vector many times
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)]
    rows += [(5000, None, ""), (5100, [0.0] * 16, ""), (5200, [float("nan")] * 16, ""), (5300, [None] + [1.0] * 15, "")]
    found = {}
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, vector string")
    for r in nearest_neighbours(df, "vec_id % 50 = 0").collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    hits = 0
    for q in range(0, 3000, 50):
        far = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        best = np.lexsort((np.arange(3000), far))[:10].tolist()
        hits += len(set(best) & {i for i, _ in found[q].values()})
        assert sorted(found[q]) == list(range(1, 11))
        assert all(abs(score - far[i]) < 1e-12 for i, score in found[q].values())
    assert set(found) == set(range(0, 3000, 50)) and hits >= 0.9 * 600


def test_neighbours_keep_their_recall_when_most_buckets_are_left_out(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BUCKET", 30)
    rng = np.random.default_rng(4)
    x = rng.standard_normal((6000, 16))
    hashes = neighbours.fit_hashing(x, len(x)).projections.shape[1]
    assert 3 ** hashes > 10 * neighbours.PROBES
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(df, "vec_id % 60 = 0").collect()}
    best = set()
    for q in range(0, 6000, 60):
        far = ((x - x[q]) ** 2).sum(axis=1)
        far[q] = np.inf
        best |= {(q, int(i)) for i in np.argsort(far)[:10]}
    recall = len(found & best) / len(best)
    assert recall >= 0.9, recall


def test_archives_return_every_page_from_small_ranges(spark):
    long = "é" * 700
    pages = [(k, f"http://a.example/{k}\r\n", long if k % 3 == 0 else "<p>%d</p>" % k, 1) for k in range(40)]
    pages += [(100, None, None, 1), (101, "", "", 1), (102, "x", "WARC/1.1 \x1f \u008b", 1), (103, "y", "\x00" * 5000, 1)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, digest int")
    found = {r.page_id: r for r in read_archives(write_archives(df), split_bytes=301).collect()}
    assert set(found) == {p[0] for p in pages}
    for i, _, html, _ in pages:
        data, row = (html or "").encode(), found[i]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        revisit = html == long and i != 39
        assert (row.record_type, row.refers_to) == (("revisit", 39) if revisit else ("response", None))
        assert row.payload is None if revisit else bytes(row.payload) == data
        assert row.intact is (None if revisit else True)
    assert read_archives(write_archives(df.limit(0))).count() == 0


def test_a_payload_that_differs_from_its_header_is_reported(spark, tmp_path):
    """The record is made up for the test: its payload was changed after the digest was taken."""
    import gzip

    df = spark.createDataFrame([(1, None, "first text")], "page_id long, url string, html string")
    archive = write_archives(df).collect()[0]
    path = archive.file.removeprefix("file://").removeprefix("file:")
    with open(path, "rb") as file:
        record = gzip.decompress(file.read())
    changed = gzip.compress(record.replace(b"first text", b"other text"))
    (tmp_path / "changed.warc.gz").write_bytes(changed)
    table = spark.createDataFrame([(f"file://{tmp_path}/changed.warc.gz", len(changed))], "file string, bytes long")
    row = read_archives(table).collect()[0]
    assert (row.payload_bytes, row.payload_digest, row.intact) == (10, hashlib.sha1(b"other text").hexdigest(), False)


def test_a_damaged_member_is_passed_over():
    import gzip

    good = [gzip.compress(b"WARC/1.1\r\nn: %d\r\n\r\n" % k) for k in range(4)]
    data = good[0] + good[1][:-9] + b"\xff" * 9 + good[2] + b"\x1f\x8b\x08 noise" + good[3]
    read = list(records_in_range(io.BytesIO(data), 0, len(data)))
    assert [gzip.decompress(g) for g in (good[0], good[2], good[3])] == read


def test_urls_follow_the_longest_rule_then_the_mined_ones(spark):
    urls = {1: "https://A.Example.ORG/es/1?x", 2: "http://example.org/en/12", 3: "http://b.org", 4: "x://c.com/de/#f",
            5: None, 6: "no scheme", 7: "http://notexample.org/es/", 8: "http://d.net/de/5", 9: "http://d.net/fr/5"}
    many = [(100 + k, f"http://h{k}.com/{'de' if k % 2 else 'fr'}/{k}") for k in range(60)]
    rows = spark.createDataFrame([(i, u, "clash") for i, u in [*urls.items(), *many]], "page_id long, url string, host string")
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(rows).collect()}
    assert len(found) == len(rows.collect())
    assert found[1] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert found[2] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert found[3] == ("b.org", "", None, "allow")
    assert found[4] == ("c.com", "/de/", "com/de/", "block")
    assert found[5] == found[6] == ("", "", None, "allow")
    assert found[7][2:] == ("org/", "allow")
    assert [found[k][3] for k in (8, 9)] == ["block", "allow"]
    assert judge_urls(rows.limit(0)).count() == 0


def test_a_telling_token_counts_wherever_it_stands(spark):
    deep = "http://{}.{}/a/b{}/c/{}/d?p=1&q=2&r=3&s=4&{}=5"
    blocked = [deep.format("www", "com", "", "casino", "t").replace("/a/", "/de/") for _ in range(30)]
    allowed = [deep.format("www", "com", "", "garden", "t").replace("/a/", "/fr/") for _ in range(30)]
    asked = [deep.format("www", "net", "", word, "t") for word in ("casino", "garden")]
    rows = spark.createDataFrame(list(enumerate(blocked + allowed + asked)), "page_id long, url string")
    verdicts = {r.page_id: r.verdict for r in judge_urls(rows).collect()}
    assert (verdicts[60], verdicts[61]) == ("block", "allow")
