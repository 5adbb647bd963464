"""Sketch queries against exact answers computed here in plain Python."""

from __future__ import annotations

import collections
import itertools
import re

import pytest

from jobsift.plans import sketches as P
from jobsift.sources.tables import read_table


def _shingles(text):
    words = [w for w in re.split("[ \t\n\x0b\f\r]+", text) if w]
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)} if len(words) >= 3 else None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_near_duplicates_against_all_pairs(spark, request, which):
    data_dir = request.getfixturevalue(which)
    store = read_table(spark, data_dir, "posting_store").collect()
    by_cat = collections.defaultdict(list)
    for r in store:
        s = _shingles(r.job_description)
        if s is not None:
            by_cat[r.category].append((r.job_ID, s))
    exact = {}
    for cat, items in by_cat.items():
        for (ia, sa), (ib, sb) in itertools.combinations(sorted(items), 2):
            exact[(ia, ib)] = len(sa & sb) / len(sa | sb)
    got = {(r.job_ID_a, r.job_ID_b): r.similarity for r in P.near_duplicate_postings(spark, data_dir).collect()}
    for pair, sim in got.items():
        assert abs(sim - exact[pair]) < 1e-12
        assert sim >= 0.6
    high = [p for p, s in exact.items() if s >= 0.9]
    if high:
        assert sum(p in got for p in high) >= 0.95 * len(high)


def test_near_duplicates_on_planted_copies(spark):
    # Descriptions made up for the test: random word texts, some copied with
    # a few words changed, one copied exactly, one copy in another category.
    import random

    rnd = random.Random(7)
    vocab = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(40):
        words = [rnd.choice(vocab) for _ in range(120)]
        rows.append((f"job_{i:03d}", "data engineer", " ".join(words)))
        if i % 4 == 0:
            edited = list(words)
            edited[rnd.randrange(120)] = "changed"
            rows.append((f"job_{i:03d}b", "data engineer", " ".join(edited)))
        if i % 10 == 0:
            rows.append((f"job_{i:03d}c", "data engineer", " ".join(words)))
            rows.append((f"job_{i:03d}d", "data scientist", " ".join(words)))
    rows.append(("job_short", "data engineer", "two words"))
    df = spark.createDataFrame(rows, "job_ID string, category string, job_description string")
    from jobsift.operators.sketches import near_duplicate_pairs

    got = {(r.job_ID_a, r.job_ID_b): r.similarity for r in near_duplicate_pairs(df).collect()}
    by_cat = collections.defaultdict(list)
    for job_id, cat, text in rows:
        s = _shingles(text)
        if s is not None:
            by_cat[cat].append((job_id, s))
    exact = {}
    for items in by_cat.values():
        for (ia, sa), (ib, sb) in itertools.combinations(sorted(items), 2):
            exact[(ia, ib)] = len(sa & sb) / len(sa | sb)
    high = [p for p, s in exact.items() if s >= 0.9]
    assert len(high) >= 10
    assert sum(p in got for p in high) >= 0.95 * len(high)
    for pair, sim in got.items():
        assert sim >= 0.6 and abs(sim - exact[pair]) < 1e-12
    assert not any(a.endswith("d") or b.endswith("d") for a, b in got)


def test_large_buckets_are_paired_in_blocks(spark, monkeypatch):
    # One made-up description with a changed word in each of 60 copies.
    from jobsift.operators import sketches

    words = [f"w{i}" for i in range(200)]
    rows = [(f"job_{i:02}", "data engineer", " ".join([*words[:3 * i], "changed", *words[3 * i + 1:]])) for i in range(60)]
    df = spark.createDataFrame(rows, "job_ID string, category string, job_description string")
    whole = sorted(map(tuple, sketches.near_duplicate_pairs(df).collect()))
    monkeypatch.setattr(sketches, "BLOCK_SETS", 4)
    assert sorted(map(tuple, sketches.near_duplicate_pairs(df).collect())) == whole
    assert len(whole) == 60 * 59 // 2
