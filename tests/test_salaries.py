"""Salary parsing against its reference SQL and on hand-written texts."""

from __future__ import annotations

import pytest

from jobsift.plans import salaries as P
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck

CASES = [(P.salary_ranges, P.SALARY_RANGES_SQL), (P.salary_by_category, P.SALARY_BY_CATEGORY_SQL)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    df = query(spark, data_dir)
    assert_same_rows(spark_rows(df), duck_rows(duck(data_dir), sql, df.columns))


def test_salary_texts(spark):
    rows = [("a", "c", "45,000 - 71,000 a year"), ("b", "c", "32.48 - 41.00 an hour"),
            ("c", "c", "Up to 186,000 a year"), ("d", "c", "From 9,500 a month"),
            ("e", "c", "200 a day"), ("f", "c", "Not provided"), ("g", "c", "1,000 - 1,200 a week")]
    store = spark.createDataFrame(rows, "job_ID string, category string, salary string")
    got = {r.job_ID: (r.period, r.salary_min, r.salary_max, r.annual_min, r.annual_max)
           for r in P.salary_ranges_of(store).collect()}
    assert got == {
        "a": ("year", 45000.0, 71000.0, 45000.0, 71000.0),
        "b": ("hour", 32.48, 41.0, 32.48 * 2080, 41.0 * 2080),
        "c": ("year", None, 186000.0, None, 186000.0),
        "d": ("month", 9500.0, None, 114000.0, None),
        "e": ("day", 200.0, 200.0, 52000.0, 52000.0),
        "g": ("week", 1000.0, 1200.0, 52000.0, 62400.0),
    }
