"""Near duplicates and components against brute force over all pairs."""

from __future__ import annotations

import random

import pytest

from jobsift.llm import near_duplicates as nd
from jobsift.operators.components import connected_components


def expected(rows, words, percent):
    """(n_shingles, component) per id, from the sets of all pairs."""
    sets = {}
    for i, text in rows:
        found = (text or "").encode().lower().split()
        sets[i] = {tuple(found[j:j + words]) for j in range(max(1, len(found) - words + 1))} if found else set()
    part = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if part[a] < part[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    part[b], changed = part[a], True
    return {i: (len(sets[i]), part[i]) for i in sets}


def made_up_texts():
    """Made-up texts: groups of edited copies, short, blank and odd ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 4)))
    texts = [None, "", " \t\n", "One", "one", "one two", "ONE TWO", "a b c d", "a b  c\nd", "É x", "é x", "x y z", "x y z"]
    for _ in range(25):
        base = [word() for _ in range(rng.randint(5, 150))]
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("words", [4, 5])
def test_equals_all_pairs(spark, words, monkeypatch):
    rows = made_up_texts()
    got = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(rows, words, 80)
    assert len(got) == len(rows)


def test_blocks_of_a_large_component_give_the_same(spark, monkeypatch):
    rows = made_up_texts()
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", 100)
    got = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(rows, 4, 80)


def test_odd_rows(spark):
    long = " ".join(map(str, range(300_000)))
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (2, long, None), (5, long + " end", "y"), (None, long, "z"), (1, "q r s t u v w", "x"), (9, "q r s t u v w", None)]
    got = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, None), (1, 1), (1, 1), (1, 1), (2, 2), (5, 2), (9, 1)]
    blank = [(1, "a b c d e f"), (1, " "), (1, None), (2, "a b c d e f g h i j k l m n o p q r s t u v w x y z"), (3, "b c d e f g h i j k l m n o p q r s t u v w x y z"), (3, ""), (2, "\t")]
    got = nd.near_duplicates(spark.createDataFrame(blank, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (1, 1), (1, 1), (2, 2), (2, 2), (3, 2), (3, 3)]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicates(empty).collect() == []


def test_components_of_paths_stars_and_loops(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, x) for x in range(200, 230)] + [(5, 5), (None, 4), (3, 3), (3, 2), (2, 3), (2, 3)]
    rng.shuffle(links)
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect())
    assert got == {**{i: 100 for i in range(100, 161)}, **{x: 7 for x in [7, *range(200, 230)]}, 5: 5, 3: 2, 2: 2}


def test_links_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    links = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (8, 8)], "a long, b long").mapInArrow(counted, "a long, b long")
    assert dict(connected_components(links, "a", "b").collect()) == {1: 1, 2: 1, 3: 1, 4: 1, 8: 8}
    assert seen.value == 4
