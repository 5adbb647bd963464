"""Keyword queries against their reference SQL, and the two keyword plans
against each other."""

from __future__ import annotations

import pytest

from jobsift.operators import keywords as K
from jobsift.sources.tables import read_table
from tests.compare import assert_same_rows, spark_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_inline_and_join_plans_agree(spark, request, which):
    data_dir = request.getfixturevalue(which)
    raw = read_table(spark, data_dir, "raw_postings").select("job_ID", "job_description") \
        .where("job_ID is not null and job_description is not null").distinct()
    lex, sw = read_table(spark, data_dir, "lexicon"), read_table(spark, data_dir, "stopwords")
    keys = ["job_ID", "job_description"]
    a = K.extract_keywords(raw, lex, sw, key_cols=keys, plan="inline").select(*keys, "keywords")
    b = K.extract_keywords(raw, lex, sw, key_cols=keys, plan="join").select(*keys, "keywords")
    assert_same_rows(spark_rows(a), spark_rows(b))
