"""Benchmark texts in documents, against plain searches over made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsift.llm import decontamination
from jobsift.llm.decontamination import FmIndex, suffix_order


def test_suffixes_are_sorted_and_phrases_located():
    rng = np.random.default_rng(3)
    text = np.concatenate([np.append(x, 0) for x in [rng.integers(1, 4, 40), *[rng.integers(1, 9, 70)] * 5, rng.integers(1, 4, 1)]])
    codes = np.where(text == 0, np.cumsum(text == 0), text + 100)
    assert suffix_order(codes).tolist() == sorted(range(len(codes)), key=lambda i: codes[i:].tolist())
    phrases = np.array([[0, 0, 2], [1, 2, 3], [3, 3, 3], [8, 7, 6], [0, 1, 1], *(text[50:53] for _ in range(2))])
    found = sorted(zip(*(x.tolist() for x in FmIndex(text, 8).search(phrases))))
    plain = [p[p > 0].tolist() for p in phrases]
    assert found == [(i, at) for i, p in enumerate(plain) for at in range(len(text)) if text[at:at + len(p)].tolist() == p]


def plain_search(text, items, words):
    split = lambda x: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), x or ""))
    own, hit, found = split(text), set(), set()
    for item_id, item in items:
        item = split(item)
        for run in {tuple(item[i:i + words]) for i in range(max(1, len(item) - words + 1))} - {()}:
            for at in range(len(own) - len(run) + 1):
                if tuple(own[at:at + len(run)]) == run:
                    hit.update(range(at, at + len(run)))
                    found.add(item_id)
    return len(own), sorted(hit), sorted(str(x) for x in found - {None})


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_items_are_found_as_by_a_plain_search(spark, block_bytes):
    rng = random.Random(5)
    words = ["Ab", "ça", "x1", "it's", "—", "word", "the", "OF", "b-c"]
    say = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=n))
    items = [(i, say(rng.randint(4, 12))) for i in range(12)] + [(3, say(9)), (None, say(5)), (50, None), (51, ""), (52, "?!"), (53, "solitary")]
    texts = []
    for i in range(80):
        planted = rng.choice([x for _, x in items if x]) if i % 2 else ""
        texts.append(f"{say(rng.randint(0, 20))} {planted}; {say(rng.randint(0, 20))}")
    texts += [None, "", " ", "Solitary", texts[1], f"{say(60_000)} {items[0][1]}"]
    docs = spark.createDataFrame([(i, x, "kept", i) for i, x in enumerate(texts)], "doc_id long, text string, _id string, spans long")
    found = decontamination.find_items(docs, spark.createDataFrame(items, "item_id long, text string"), words=5, block_bytes=block_bytes)
    assert found.columns == ["doc_id", "text", "_id", "n_words", "spans", "items"]
    for row in found.collect():
        hit = [x for first, last in row.spans for x in range(first, last + 1)]
        if row.doc_id < len(texts) - 1:
            assert (row.n_words, hit, row["items"]) == plain_search(texts[row.doc_id], items, 5)
        assert row._id == "kept" and all(a.last + 1 < b.first for a, b in zip(row.spans, row.spans[1:]))


def test_empty_tables_and_cut_texts(spark):
    docs = spark.createDataFrame([(1, "Keep this. Leaked item TEXT here, and this"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "leaked item text here")], "item_id long, text string")
    found = decontamination.find_items(docs, items)
    left = {r.doc_id: r.rest for r in found.select("doc_id", decontamination.without_spans(F.col("text"), F.col("spans")).alias("rest")).collect()}
    assert left == {1: "Keep this. , and this", 2: None}
    assert decontamination.find_items(docs.limit(0), items).collect() == []
    assert {(r.doc_id, r.n_words, len(r.spans)) for r in decontamination.find_items(docs, items.limit(0)).collect()} == {(1, 8, 0), (2, 0, 0)}
