"""Archives read back what was written; graph search is held against brute force."""

import base64
import hashlib

import numpy as np
import pyarrow as pa

from llm import archive, neighbours


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a.example/x y", "<p>é</p>"), (2, None, None), (3, "http://a.example/\r\nbad", "same"), (7, "u", "same"), (9, "u", ""),
             (5, "u", "same"), (8, "u", "big " * 50_000), (None, "u", "lost")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    manifest = archive.write_archives(table, f"{tmp_path}/a", file_bytes=300)
    assert manifest.count() > 1 and manifest.agg({"records": "sum"}).first()[0] == 8
    largest = {}
    for k, _, html in pages[:-1]:
        largest[html or ""] = max(k, largest.get(html or "", 0))
    want = {}
    for k, _, html in pages[:-1]:
        raw, first = (html or "").encode(), largest[html or ""]
        want[k] = (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(), "response" if k == first else "revisit", None if k == first else first)
    want[None] = (4, base64.b32encode(hashlib.sha1(b"lost").digest()).decode(), "response", None)
    assert {r[0]: tuple(r[1:]) for r in archive.read_archives(spark, f"{tmp_path}/a").collect()} == want
    archive.write_archives(table.repartition(2), f"{tmp_path}/b", least_bytes=5)
    assert {r.page_id: r.record_type for r in archive.read_archives(spark, f"{tmp_path}/b").collect()} == dict.fromkeys([None, 1, 2, 3, 5, 7, 8, 9], "response")
    archive.write_archives(table.filter("false"), f"{tmp_path}/c")
    assert archive.read_archives(spark, f"{tmp_path}/c").count() == 0


def test_every_version_of_a_page_keeps_its_payload(spark, tmp_path):
    pages = [(5, "u", "copy of 9"), (5, "u", "only here"), (5, "u", "copy of 8"), (9, "u", "copy of 9"), (8, "u", "copy of 8"),
             (None, "a", "no id"), (None, "b", "no id"), (None, "b", "copy of 9")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    for name, file_bytes in (("one", 1 << 20), ("many", 1)):
        manifest = archive.write_archives(table.repartition(3), f"{tmp_path}/{name}", file_bytes=file_bytes)
        assert manifest.select("file").distinct().count() == manifest.count()
        digests = {base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(): html for _, _, html in pages}
        got = [(r.page_id, digests[r.payload_digest], r.refers_to) for r in archive.read_archives(spark, f"{tmp_path}/{name}").collect()]
        assert sorted(got, key=str) == sorted([(5, "copy of 9", 9), (5, "only here", None), (5, "copy of 8", 8), (9, "copy of 9", None), (8, "copy of 8", None),
                                               (None, "no id", None), (None, "no id", None), (None, "copy of 9", None)], key=str)


def test_neighbours_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 500)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    x[100:300] = x[100]  # many copies of one vector: ties go to the smaller id
    rows = [(k, v.tolist(), "a") for k, v in enumerate(x)]
    rows += [(2000, None, "a"), (2020, [0.0] * 16, "a"), (2040, [float("nan")] + [1.0] * 15, "a"), (2060, [None] + [1.0] * 15, "a"), (2080, [1.0, 2.0], "a")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    got = {}
    for r in neighbours.nearest_neighbours(table, table.filter("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, 1500, 20))
    hits = 0
    for q, found in got.items():
        score = x @ x[q]
        score[q] = -np.inf
        best = np.lexsort([np.arange(1500), -score.round(9)])[:10]
        hits += len(set(best) & {v for v, _ in found})
        assert np.allclose([s for _, s in found], score[[v for v, _ in found]])
    assert hits / (10 * len(got)) > 0.95
    assert neighbours.nearest_neighbours(table.filter("false"), table).count() == 0


def test_record_headers_stay_on_their_lines():
    raw = archive.record(1, "http://a.example/\r\nWARC-Type: forged", "x", None, "2026-01-01T00:00:00Z")
    assert raw.count(b"WARC-Type") == 2 and b"\r\nWARC-Type: forged" not in raw
    assert pa.array([raw]).type == pa.binary()


def test_one_very_long_vector_hides_no_others(spark):
    x = np.random.default_rng(8).normal(size=(3000, 24))
    x[1234] *= 10_000
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.filter("vec_id % 30 = 0"), 20).collect()
    scores, hits = x @ x.T, 0
    np.fill_diagonal(scores, -np.inf)
    for r in found:
        hits += r.vec_id in np.argsort(-scores[r.query_id])[:20]
    assert len(found) == 2000 and hits >= 0.95 * 2000
