"""Archives and address filtering on small rows."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib

import pytest

from jobsift.llm import url_filter, warc

COLUMNS = "capture_id long, url string, captured_at timestamp, request string, response_head string, payload string, metadata string"


def test_archives_round_trip(spark, tmp_path):
    tricky = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nbé"
    payloads = {1: "<p>x</p>", 2: tricky, 3: "<p>x</p>", 4: None, 5: "", 6: "y" * 3_000_000, 7: tricky}
    rows = [(i, f"http://a/{i}\nX: 1" if i == 2 else None if i == 3 else f"http://a/{i}", dt.datetime(2024, 1, 1), None if i == 5 else "GET / HTTP/1.1", "HTTP/1.1 200 OK", x, f"id: {i}") for i, x in payloads.items()]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, COLUMNS), path)
    got = {int(bytes(r.metadata[0].payload)[4:]): r for r in warc.assemble_captures(warc.read_records(spark, path)).collect()}
    assert sorted(got) == sorted(payloads)
    first = {1: 1, 2: 2, 3: 1, 4: 4, 5: 4, 6: 6, 7: 2}
    for i, r in got.items():
        data = (payloads[i] or "").encode()
        full = r.original or r.captured
        assert r.captured.record_type == ("response" if first[i] == i else "revisit")
        assert bytes(full.payload) == data and full.payload_bytes == len(data)
        assert r.captured.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert full.record_id == got[first[i]].capture_id
        assert len(r.requests) == (i != 5)
    assert got[3].captured.target_uri is None and got[2].captured.target_uri == "http://a/2%0AX: 1"
    none = str(tmp_path / "none")
    warc.write_archives(spark.createDataFrame([], COLUMNS), none)
    assert warc.assemble_captures(warc.read_records(spark, none)).collect() == []


def test_records_named_either_way_and_over_a_third(spark):
    blank = (None, None, [], None, None, None, 0, False, "", b"")
    record = lambda i, kind, near: (i, kind, None, None, near, *blank[3:])
    rows = [record("r", "response", ["q"]), record("q", "request", []), record("m", "metadata", ["q"]), record("n", "metadata", ["r", "gone"]), record("n", "metadata", ["r", "gone"]), record("x", "request", ["gone"])]
    [got] = warc.assemble_captures(spark.createDataFrame(rows, warc.RECORD)).collect()
    assert (got.capture_id, [x.record_id for x in got.requests], [x.record_id for x in got.metadata]) == ("r", ["q"], ["m", "n"])


def test_rules_and_links(spark):
    link = lambda *hosts: "".join(f'<a HREF="//{h}/x">' for h in hosts) + "<a href=/en/y>"
    rows = [(1, "http://Good.org/a?q", link("fine.net")), (2, "https://fine.net/b#f", None), (3, "http://farm.net/", link("bad.com", "bad.com")), (4, "http://bad.com/de/1", ""),
            (5, None, link("bad.com")), (6, "nothing", None), (7, "http://m.bad.com/fr/", ""), (7, "http://m.bad.com/fr/", ""), (8, "x://other.net", link("other.net"))]
    rules = [("allow", "org/"), ("block", "bad.com/"), ("allow", "bad.com/fr/")]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, rule string")
    got = sorted(map(tuple, url_filter.judge(pages, rules).collect()), key=str)
    assert got == [(1, "good.org", "/a", "org/", "allow"), (2, "fine.net", "/b", None, "allow"), (3, "farm.net", "/", None, "block"), (4, "bad.com", "/de/1", "bad.com/", "block"),
                   (5, "", "", None, "allow"), (6, "", "", None, "allow"), *[(7, "m.bad.com", "/fr/", "bad.com/fr/", "allow")] * 2, (8, "other.net", "", None, "allow")]
    assert url_filter.judge(pages.limit(0), rules).collect() == []


def test_spread_reaches_hosts_behind_a_seed_of_little_weight(spark):
    links = spark.createDataFrame([("t", "a", "b", 1), ("t", "b", "c", 1)], "kind string, source string, target string, n long")
    seeds = spark.createDataFrame([("t", "a", 1), ("t", "large", 10_000_000)], "kind string, host string, n long")
    assert {r.host for r in url_filter.spread(links, seeds).collect()} == {"a", "b", "c", "large"}


def test_spread_equals_a_plain_computation(spark):
    links = [("a", "b", 3), ("a", "c", 1), ("b", "c", 1), ("c", "a", 2), ("d", "a", 5)]
    got = {r.host: r.score for r in url_filter.spread(spark.createDataFrame([("t", *x) for x in links], "kind string, source string, target string, n long"),
                                                      spark.createDataFrame([("t", "a", 1), ("t", "d", 3)], "kind string, host string, n long")).collect()}
    score = dict.fromkeys("abcd", 0.0)
    for _ in range(300):
        score = {h: 0.15 * {"a": 0.25, "d": 0.75}.get(h, 0) + 0.85 * sum(score[s] * n / sum(m for x, _, m in links if x == s) for s, t, n in links if t == h) for h in score}
    assert got == pytest.approx(score, abs=1e-4)
