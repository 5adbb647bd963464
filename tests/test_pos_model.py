"""The trained tagger: best paths against exhaustive search, and errors on
held-out sentences against guessing each word's most frequent tag."""

from __future__ import annotations

import collections
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsift.operators import keywords as K
from jobsift.operators.pos_model import best_paths
from jobsift.plans.pos_model import pos_tag_model, tagger_evaluation
from jobsift.sources.tables import read_table


def test_best_paths_equal_exhaustive_search():
    rng = np.random.default_rng(3)
    lengths = np.array([2, 0, 4, 1, 3, 4])
    scores, first, after = rng.normal(size=(lengths.sum(), 3)), rng.normal(size=3), rng.normal(size=(3, 3))
    found = best_paths(scores, lengths, first, after)
    assert [len(p) for p in found] == lengths.tolist()
    for path, own in zip(found, np.split(scores, np.cumsum(lengths)[:-1])):
        def score(p):
            return sum(own[i, x] + (after[p[i - 1], x] if i else first[x]) for i, x in enumerate(p))
        assert tuple(path) == max(itertools.product(range(3), repeat=len(own)), key=score)


def _baseline_errors(rows) -> int:
    """Each lower-cased token gets its most frequent tag in the other folds."""
    counts = collections.defaultdict(collections.Counter)
    for r in rows:
        for fold in range(5):
            if r.sentence_id % 5 != fold:
                counts[fold, r.token.lower()][r.tag] += 1
    best = {k: min(c, key=lambda tag: (-c[tag], tag)) for k, c in counts.items()}
    return sum(best.get((r.sentence_id % 5, r.token.lower()), "NN") != r.tag for r in rows)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_held_out_errors_are_at_most_half_of_the_baseline(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = tagger_evaluation(spark, data_dir).collect()
    given = read_table(spark, data_dir, "tagged_sentences").filter("size(tokens) = size(tags)")
    expected = given.select("sentence_id", F.posexplode(F.arrays_zip("tokens", "tags"))).collect()
    assert sorted((r.sentence_id, r.pos, r.token, r.tag) for r in rows) == sorted((r.sentence_id, r.pos, r.col.tokens, r.col.tags) for r in expected)
    wrong = sum(r.predicted != r.tag for r in rows)
    assert all(r.predicted for r in rows) and 2 * wrong <= _baseline_errors(rows)


def test_query_tags_every_token(spark, odd):
    out = pos_tag_model(spark, odd)
    tokens = K.tokenize(read_table(spark, odd, "posting_store"))
    assert sorted(map(tuple, out.select("job_ID", "pos", "token").collect())) == sorted(map(tuple, tokens.collect()))
    assert out.filter(F.col("tag").isNull()).count() == 0
