"""Repeated lines and passages on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from jobsift.llm import repeated_lines, repeated_passages


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghiéß", k=rng.randint(2, 9))) for _ in range(n))


def made_up_documents():
    rng = random.Random(4)
    shared = [[words(rng, 8) for _ in range(rng.randint(3, 7))] for _ in range(6)]
    docs = {}
    for i in range(80):
        blocks = [[words(rng, rng.randint(1, 9))] for _ in range(rng.randint(0, 6))] + rng.choices(shared, k=rng.randint(0, 2))
        rng.shuffle(blocks)
        lines = [line for block in blocks for line in block]
        if rng.random() < 0.3:
            lines.insert(0, "a common header")
        docs[i] = lines
    return docs, shared


def test_shared_runs_stay_once(spark):
    docs, shared = made_up_documents()
    rows = [(i, "\n".join(lines)) for i, lines in docs.items()]
    got = {r.doc_id: r for r in repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    left = {i: r.text.split("\n") if r.text else [] for i, r in got.items()}
    assert sorted(got) == sorted(docs)
    for run in shared:
        for line in run:
            holders = [i for i in docs if line in docs[i]]
            assert [i for i in left if line in left[i]] == holders[:1]
    for i, lines in docs.items():
        rest = iter(lines)
        assert all(x in rest for x in left[i])
        removed = [x for x in lines if x not in left[i]]
        assert all(any(x in run for run in shared) or x == "a common header" for x in removed)
        assert got[i].lines_removed == len(lines) - len(left[i]) or not lines


def test_short_lines_between_different_neighbours_stay_once(spark):
    rows = [(i, f"own {i}\nall rights reserved\n \t\r\nalso own {i}\nread more\nshare this\nend {i}") for i in range(40)]
    got = {r.doc_id: (r.text, r.lines_removed) for r in repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: (text, 0) if i == 0 else (f"own {i}\n \t\r\nalso own {i}\nend {i}", 3) for i, text in rows}


def test_lines_of_odd_rows(spark):
    long = words(random.Random(1), 60)
    rows = [(1, "a\nb\nc"), (1, "a\nb\nc"), (2, None), (3, ""), (4, "x\n\na\n\nb\nc\n"), (None, "q\na\nb\nc"), (5, long), (6, f"{long}\nend"), (7, "z\n" * 30_000)]
    docs = spark.createDataFrame([(*r, "k") for r in rows], "doc_id long, text string, lines_removed string")
    got = sorted(((r.doc_id or 99, r.text, r.lines_removed) for r in repeated_lines.drop_repeated_lines(docs).collect()), key=str)
    assert [x for x in got if x[0] != 7] == sorted([(1, "a\nb\nc", 0), (1, "a\nb\nc", 0), (2, None, 0), (3, "", 0), (4, "x\n\n\n", 3), (99, "q", 3), (5, long, 0), (6, "end", 1)], key=str)
    assert repeated_lines.drop_repeated_lines(docs.limit(0)).collect() == []


def plain_deletion(docs, window):
    """What is left when every run of ``window`` lines seen before is deleted."""
    seen, left = set(), {}
    for i in sorted(docs):
        lines = [(at, x) for at, x in enumerate(docs[i]) if x.strip()]
        gone = set()
        for at in range(len(lines) - window + 1):
            run = tuple(x for _, x in lines[at:at + window])
            if run in seen:
                gone.update(at for at, _ in lines[at:at + window])
            seen.add(run)
        left[i] = [x for at, x in enumerate(docs[i]) if at not in gone]
    return left


@pytest.mark.parametrize("window", [1, 2, 4])
def test_runs_go_as_by_a_plain_loop(spark, window):
    rng = random.Random(11)
    shared = [words(rng, 3) for _ in range(30)]
    docs = {}
    for i in range(150):
        lines = []
        for _ in range(rng.randint(1, 6)):
            at = rng.randrange(30)
            lines += rng.choice([[words(rng, 2)], shared[at:at + rng.randint(1, 9)], ["", "common"], ["common"] * 5])
        docs[i] = lines
    rows = [(i, "\n".join(lines), f"id {i}", i, "k") for i, lines in docs.items()]
    found = repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, _id string, key long, _repeated string"), window=window)
    assert found.columns == ["doc_id", "text", "_id", "key", "_repeated", "lines_removed"]
    left = plain_deletion(docs, window)
    assert {tuple(r) for r in found.collect()} == {(i, "\n".join(left[i]), f"id {i}", i, "k", len(docs[i]) - len(left[i])) for i in docs}


def test_every_window_holds_a_fingerprint():
    lines = np.random.default_rng(1).integers(0, 20, 500)
    for window in (1, 3, 8):
        at = repeated_lines.fingerprints(lines, window)
        assert at[0] < window and np.diff(at).max() <= window and at[-1] >= len(lines) - window


def test_chunks_do_not_depend_on_what_stands_before():
    rng = random.Random(2)
    passage = words(rng, 400).encode()
    cuts = []
    for before in (b"", words(rng, 50).encode(), words(rng, 173).encode()):
        data = np.frombuffer(before + passage, np.uint8)
        ends = repeated_passages.chunk_ends(data, np.array([0, len(data)])) - len(before)
        cuts.append([x for x in ends.tolist() if x > 16])
    assert cuts[0] == cuts[1] == cuts[2]
    assert 15 < len(passage) / len(cuts[0]) < 70


def test_planted_passages_stay_once(spark):
    rng = random.Random(6)
    passages = [words(rng, rng.randint(50, 90)) for _ in range(60)]
    rows, holders = [], {}
    for i in range(300):
        parts = [words(rng, rng.randint(5, 60)) for _ in range(3)]
        if i % 2:
            which = rng.randrange(len(passages))
            holders.setdefault(which, []).append(i)
            parts.insert(rng.randint(0, 3), passages[which])
        rows.append((i, " ".join(parts)))
    got = {r.doc_id: r for r in repeated_passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    later = {i for x in holders.values() for i in x[1:]}
    assert all(got[i].text == text and not got[i].bytes_removed for i, text in rows if i not in later)
    assert sum(got[i].bytes_removed > 0 for i in later) >= 0.97 * len(later)


def test_every_passage_of_fifty_words_is_found():
    rng = random.Random(8)
    for _ in range(3000):
        passage = words(rng, 50)
        first, second = (f"{words(rng, 20)} {passage} {words(rng, 20)}".encode() for _ in range(2))
        data = np.frombuffer(first, np.uint8)
        known = repeated_passages.digests(data, repeated_passages.chunk_ends(data, np.array([0, len(data)])))
        assert len(second) - len(repeated_passages.without_repeats(second, known)) >= len(passage.encode()) - 160


def test_passages_of_odd_rows(spark):
    text = words(random.Random(9), 80)
    rows = [(1, text), (1, text), (2, None), (3, ""), (None, text), (4, "é" * 50_000), (5, "short")]
    docs = spark.createDataFrame([(*r, "k", "mine") for r in rows], "doc_id long, text string, bytes_removed string, _id string")
    got = repeated_passages.drop_repeated_passages(docs).collect()
    assert {r._id for r in got} == {"mine"}
    assert sum(r.text == text for r in got) == 2 and len(got) == len(rows)
    assert {r.doc_id: r.bytes_removed for r in got if r.doc_id in (1, 2, 3, 5)} == {1: 0, 2: 0, 3: 0, 5: 0}
    assert [r.bytes_removed for r in got if r.doc_id is None][0] == pytest.approx(len(text.encode()), abs=150)
    assert repeated_passages.drop_repeated_passages(docs.limit(0)).collect() == []
