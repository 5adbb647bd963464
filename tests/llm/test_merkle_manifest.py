"""The dataset manifest, against a tree built by a plain loop."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from jobsift.llm import merkle_manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in values))


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def plain_manifest(rows, now):
    """(id, leaf) -> what the manifest says; rows are (id, group, text)."""
    groups = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    members = {g: sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[0], r[2]))) for g in groups}
    trees = {g: tree([leaf(r[0], r[2]) for r in members[g]]) for g in groups}
    top = tree([trees[g][-1][0] for g in groups])
    for number, g in enumerate(groups):
        for i, row in enumerate(members[g]):
            folded, siblings = leaf(row[0], now(row)), []
            for levels, at in ((trees[g], i), (top, number)):
                for nodes in levels[:-1]:
                    first = at - at % 8
                    run = nodes[first:first + 8]
                    siblings.append("".join(run[:at - first] + run[at - first + 1:]))
                    run[at - first] = folded
                    folded, at = digest(*run), at // 8
            yield row[0], leaf(row[0], row[2]), trees[g][-1][0], top[-1][0], siblings, folded


@pytest.mark.parametrize("rows", [
    [(i, f"g{i % 11}" if i % 3 else None, f"tëxt {i}") for i in range(300)],
    # One group that fills several tasks and several levels of blocks.
    [(i, "hot" if i % 50 else "é", str(i)) for i in range(9000)],
    # Repeated rows and ids, missing ids and values.
    [(None, None, None), (1, "", ""), (1, "", ""), (1, "", "other"), (None, "a", "x"), (2, "a", None)],
    [(5, "only", "x")],
])
def test_manifest_equals_a_plain_tree(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("key", F.lit(1)).repartition(5)
    changed = F.when(F.col("doc_id") % 7 == 0, "changed").otherwise(F.col("text"))
    found = merkle_manifest.manifest(docs, merkle_manifest.leaf(F.col("doc_id"), F.col("text")), merkle_manifest.leaf(F.col("doc_id"), changed))
    plain = plain_manifest(rows, lambda r: "changed" if r[0] is not None and r[0] % 7 == 0 else r[2])
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, plain))


def test_unchanged_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, "a", "x" * 70_000) for i in range(20)], "doc_id long, lang string, text string")
    value = merkle_manifest.leaf(F.col("text"))
    assert all(r.folded_root == r.root for r in merkle_manifest.manifest(docs, value).collect())
    assert merkle_manifest.manifest(docs.limit(0), value).collect() == []
