"""WARC archives and vector searches against exact results.

Pages and vectors are made up for the tests, and archives are damaged on purpose.
"""

from __future__ import annotations

import base64
import gzip
import hashlib

import numpy as np
import pytest
from conftest import scratch_dir

from cartwheel.llm import archives, prefix_forest, threshold_topk

PAGES = [(1, "http://a.test/", "<p>é</p>"), (2, "http://b.test/x y\r\n", "<p>é</p>"), (3, None, None), (4, "u", ""),
         (5, "u", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"), (None, "u", "<p>é</p>"), (6, "u", "long " * 100_000)]


def test_archives_round_trip(spark):
    path = f"{scratch_dir()}/warc"
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumnRenamed("x", "payload")
    archives.write_archives(pages, path)
    rows = {r.record_id: r for r in archives.read_archives(spark, path).collect()}
    assert len(rows) == len(PAGES) and not any(r.problem for r in rows.values())
    for page_id, _, html in PAGES:
        row, payload = rows[f"<urn:page:{page_id or ''}>"], (html or "").encode()
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.payload_bytes == len(payload)
        assert row.payload == (payload if row.record_type == "response" else None)
    assert {k: r.refers_to for k, r in rows.items() if r.refers_to} == {
        "<urn:page:1>": "<urn:page:2>", "<urn:page:>": "<urn:page:2>", "<urn:page:3>": "<urn:page:4>"}
    archives.write_archives(pages.limit(0), f"{path}-empty")
    assert archives.read_archives(spark, f"{path}-empty").count() == 0


@pytest.mark.parametrize("zipped", [False, True])
def test_records_after_damage_are_recovered(zipped):
    records = [archives.compose(n, "u", b"payload %d " % n * 50, None, "d") + archives.RECORD_END for n in range(6)]
    if zipped:
        records = [gzip.compress(record) for record in records]
    damaged = records[1][:200] + b"\0\0\0" + records[1][203:]
    data = b"".join([records[0], damaged, records[2], b"junk", records[3], records[4][:-30], records[5]])
    found = list(archives.salvage(data))
    assert [r["record_id"] for r in found if "problem" not in r] == [f"<urn:page:{n}>" for n in (0, 2, 3, 5)]
    assert sum(r["length"] for r in found) == len(data) and sum("problem" in r for r in found) == 3
    assert list(archives.salvage(b"nothing here")) == [
        {"offset": 0, "length": 12, "problem": "no version line"}]


def test_members_with_many_records():
    # Digits of square roots, so that the packed records are long enough to damage one of the later ones.
    text = ["".join(str(n ** 0.5 * k)[2:] for k in range(2, 5000)).encode() for n in (2, 3, 5, 7)]
    records = [archives.compose(n, "u", text[n], None, "d") + archives.RECORD_END for n in range(4)]
    whole = gzip.compress(records[0] + b"junk" + records[1] + records[2])
    found = list(archives.salvage(whole + gzip.compress(records[3])))
    assert [r.get("record_id", r.get("problem")) for r in found] == [
        "<urn:page:0>", "no version line", "<urn:page:1>", "<urn:page:2>", "<urn:page:3>"]
    assert {(r["offset"], r["length"]) for r in found[:4]} == {(0, len(whole))} and found[4]["offset"] == len(whole)
    assert [r["member_offset"] for r in found[:3]] == [0, len(records[0]), len(records[0]) + 4]

    damaged = whole[:-2000] + bytes(1000) + whole[-1000:]
    for data in (damaged + gzip.compress(records[3]), whole[:-2000]):
        found = list(archives.salvage(data))
        assert [r["record_id"] for r in found if "problem" not in r][:2] == ["<urn:page:0>", "<urn:page:1>"]
        assert "<urn:page:2>" not in {r.get("record_id") for r in found}
        assert [r["offset"] for r in found if "problem" in r] == [0]
    assert list(archives.salvage(gzip.compress(b""))) == [
        {"offset": 0, "length": len(gzip.compress(b"")), "problem": "member without content"}]


def vectors(count, size, seed):
    draw = np.random.default_rng(seed)
    rows = draw.standard_normal((count, size)).astype(np.float32)
    rows[50:150] = rows[50]  # many copies, so that many scores tie
    return rows


@pytest.fixture(scope="module")
def table(spark):
    rows = [(n, [float(x) for x in row]) for n, row in enumerate(vectors(900, 12, 1))]
    odd = [(1000, None), (1001, [None] * 12), (1002, [float("nan")] * 12), (1003, []), (5, rows[5][1]), (None, rows[6][1])]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")


def expected(scores, own, k):
    order = np.lexsort((np.arange(len(scores)), -scores))
    return [(int(n), scores[n]) for n in order if n != own][:k]


def test_threshold_search_is_exact(table):
    rows = threshold_topk.integer_vectors(table, "vec_id", "embedding", 64)
    got = threshold_topk.exact_top_k(rows, rows.where("vec_id % 50 = 0"), 10).orderBy("query_id", "rank").collect()
    whole = np.floor(vectors(900, 12, 1).astype(float) * 64).astype(int)
    for query in range(0, 900, 50):
        assert [(r.vec_id, r.score) for r in got if r.query_id == query] == expected(whole @ whole[query], query, 10)
    few = rows.where("vec_id < 4")
    assert threshold_topk.exact_top_k(few, few, 10).count() == 12
    assert threshold_topk.exact_top_k(rows.limit(0), rows.limit(0), 10).count() == 0


def test_threshold_search_stops_early():
    draw = np.random.default_rng(2)
    rows = draw.integers(0, 1000, (5000, 2))
    lists = np.argsort(-rows, axis=0, kind="stable")

    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, key):
            if isinstance(key, tuple) and isinstance(key[0], slice):
                Counted.read += key[0].stop - key[0].start
            return np.asarray(self)[key]

    best, scores = threshold_topk.threshold_search(rows, lists.view(Counted), np.array([3, 1]), 5, np.zeros(0, int))
    assert list(scores) == sorted(rows @ [3, 1], reverse=True)[:5]
    assert Counted.read < 5000


def test_forest_recall(table):
    rows = prefix_forest.nonzero_vectors(table, "vec_id", "embedding")
    got = prefix_forest.nearest(rows, rows.where("vec_id % 20 = 0"), 20).collect()
    whole = vectors(900, 12, 1).astype(float)
    found = total = 0
    for query in range(0, 900, 20):
        own = {r.vec_id: r.score for r in got if r.query_id == query}
        assert all(score == pytest.approx(whole[n] @ whole[query]) for n, score in own.items())
        best = {n for n, _ in expected(whole @ whole[query], query, 20)}
        found, total = found + len(best & set(own)), total + len(best)
    assert found >= 0.9 * total
    assert prefix_forest.nearest(rows.limit(0), rows.limit(0), 20).count() == 0
