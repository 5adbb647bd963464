"""Store reports against their reference SQL."""

from __future__ import annotations

import collections
import itertools

import pytest

from jobsift.operators.openings import distinct_openings
from jobsift.plans import store_reports as P
from jobsift.sources.tables import read_table
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck

CASES = [(P.daily_posting_counts, P.DAILY_POSTING_COUNTS_SQL),
         (P.company_posting_counts, P.COMPANY_POSTING_COUNTS_SQL),
         (P.keyword_trends, P.KEYWORD_TRENDS_SQL)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    df = query(spark, data_dir)
    assert_same_rows(spark_rows(df), duck_rows(duck(data_dir), sql, df.columns))


def _check_openings(found, texts: dict[str, str]) -> None:
    """Compare the groups with the similarity of all pairs of texts."""
    rows = {r.job_ID: r for r in found}
    assert len(found) == len(rows) and set(rows) == set(texts)
    groups = collections.defaultdict(list)
    for r in found:
        groups[r.opening_id].append(r.job_ID)
    for opening, members in groups.items():
        assert opening == min(members) and {rows[m].postings for m in members} == {len(members)}
    words = {i: t.split() for i, t in texts.items()}
    sets = {i: {tuple(w[n:n + 3]) for n in range(len(w) - 2)} for i, w in words.items()}
    reach = {i: i for i in texts}

    def root(i):
        while reach[i] != i:
            i = reach[i]
        return i

    alike = together = 0
    for a, b in itertools.combinations(sorted(i for i in texts if sets[i]), 2):
        shared = len(sets[a] & sets[b])
        similarity = shared / (len(sets[a]) + len(sets[b]) - shared)
        same = rows[a].opening_id == rows[b].opening_id
        assert same or words[a] != words[b]
        if similarity >= 0.9:
            alike, together = alike + 1, together + same
        if same and similarity >= 0.6:
            reach[root(b)] = root(a)
    assert alike and together >= 0.95 * alike
    for members in groups.values():
        assert len({root(m) for m in members}) == 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_openings_against_all_pairs(spark, request, which):
    data_dir = request.getfixturevalue(which)
    texts = {r.job_ID: r.job_description for name in ("archived_postings", "posting_store") for r in read_table(spark, data_dir, name).collect()}
    _check_openings(P.distinct_openings(spark, data_dir).collect(), texts)


def test_openings_of_made_up_postings(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [("b", text), ("a", text.replace(" ", " \n ")), ("c", text + " more"), ("d", "two words"), ("e", "two words"), ("f", None), ("g", "")]
    found = distinct_openings(spark.createDataFrame(rows, "job_ID string, job_description string")).collect()
    assert sorted(map(tuple, found)) == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1), ("e", "e", 1), ("f", "f", 1), ("g", "g", 1)]
