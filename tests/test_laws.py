"""Laws of the operators, checked on generated rows and on the tables."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobsift import schema
from jobsift.functions import keywords as kw
from jobsift.functions.text import format_percentage, normalize_text, parse_scrape_time
from jobsift.operators import cleaning, ingest, matching
from jobsift.sources.tables import read_table

TEXT = st.text(alphabet=st.characters(min_codepoint=0, max_codepoint=0x2FF) | st.sampled_from(list("CI/CD C++ C# É ﬁ ✓")),
               max_size=40)


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_normalising_is_idempotent_and_case_blind(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select("v", normalize_text("v").alias("a"), normalize_text(normalize_text("v")).alias("b"),
                    normalize_text(F.upper("v")).alias("c")).collect()
    for r in out:
        assert r.a == r.b
        # Beyond ASCII, upper-casing may give other letters (a ligature becomes two).
        assert r.a == r.c or not r.v.isascii()
        assert set(r.a) <= set("abcdefghijklmnopqrstuvwxyz0123456789 \t\n\x0b\f\r.,_-")


def test_scrape_time_layouts(spark):
    cases = {"2024-04-18T17:41": dt.datetime(2024, 4, 18, 17, 41),
             "2024-04-18 17:41:19.5": dt.datetime(2024, 4, 18, 17, 41, 19, 500000),
             "2024-04-18T17:41:19.123456": dt.datetime(2024, 4, 18, 17, 41, 19, 123456),
             "04/18/2024 17:41": None, "2024-13-01T00:00:00": None, "not a time": None,
             "2024-02-30T00:00": None, " 2024-04-18T17:41": None, "2024-04-18T17:41\n": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", parse_scrape_time("s").alias("t")).collect()}
    assert got == cases


def test_percentage_text(spark):
    df = spark.createDataFrame([(100.0,), (0.0,), (100 * (1 / 3),), (0.0005,), (None,)], "p double")
    got = [r.t for r in df.select(format_percentage("p").alias("t")).collect()]
    assert got == ["100.0", "0.0", "33.33333333333333", "5.0E-4", "NaN"]


def test_token_rules(spark):
    cases = {"Java": ["java"], "node.js": ["node", "js"], "C++": ["c"], "a--b": ["a", "", "b"],
             "***": [""], "job-related": ["job"], "CI/CD": ["CI", "CD"], "good/Remote": ["good", "Remote"],
             "a/": ["a"], "/a": ["", "a"], "/": [], "x[1]y[2]z": ["xz"], "x[a/b]": ["x"], "[Remote]": [""],
             "café": ["caf"]}
    stops = ["remote", "related", "good"]
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    out = df.select("t", kw.token_keywords(F.col("t"), lambda w: F.array_contains(F.lit(stops), w)).alias("k"))
    assert {r.t: list(r.k) for r in out.collect()} == cases


def test_cleaning_twice_changes_nothing(spark, odd):
    raw = read_table(spark, odd, "raw_postings").select(*schema.POSTING_COLUMNS)
    once = cleaning.clean_postings(raw)
    again_raw = once.withColumn("timeScraped", F.date_format("timeScraped", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    twice = cleaning.clean_postings(again_raw)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))


def test_ingesting_twice_inserts_nothing(spark, odd):
    raw = read_table(spark, odd, "raw_postings")
    store = read_table(spark, odd, "posting_store")
    first = ingest.per_batch_new_rows(raw, store)
    grown = store.unionByName(first.select(*schema.POSTING_COLUMNS))
    assert ingest.new_postings(cleaning.storable_postings(raw.select(*schema.POSTING_COLUMNS)), grown) \
        .join(first.select("job_ID"), "job_ID").count() == 0


def test_matched_plus_unmatched_is_total(spark, odd):
    from jobsift.sources import resumes

    t = {n: read_table(spark, odd, n) for n in ("match_requests", "posting_store", "lexicon", "stopwords")}
    decoded = resumes.resume_text(read_table(spark, odd, "resumes"))
    details = matching.match_details(t["match_requests"], t["posting_store"], decoded, t["lexicon"],
                                     t["stopwords"])
    bad = details.filter(F.size("matched_keywords") + F.size("unmatched_keywords") != F.size("total_keywords"))
    assert bad.count() == 0
    assert details.count() == details.select("resume_id", "job_ID").distinct().count()


def test_partitioning_changes_no_result(spark, odd):
    raw = read_table(spark, odd, "raw_postings").select(*schema.POSTING_COLUMNS)
    a = cleaning.clean_postings(raw)
    b = cleaning.clean_postings(raw.repartition(7))
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_category_filter_exact_or_case_insensitive(spark):
    rows = [("a", "data engineer"), ("b", "Data Engineer"), ("c", " data engineer"), ("d", "data scientist")]
    store = spark.createDataFrame(rows, "job_ID string, category string")
    exact = {r.job_ID for r in matching.filter_category(store, "data engineer").collect()}
    folded = {r.job_ID for r in matching.filter_category(store, "DATA engineer", ignore_case=True).collect()}
    injected = matching.filter_category(store, "x' OR '1'='1").count()
    assert exact == {"a"} and folded == {"a", "b"} and injected == 0
    assert matching.filter_category(store, None).count() == 0


def test_percentage_text_refuses_non_numbers(spark):
    import pytest

    ok = spark.createDataFrame([("70.5",)], "p string").select(format_percentage("p").alias("t")).first().t
    assert ok == "70.5"
    bad = spark.createDataFrame([("not a double",)], "p string").select(format_percentage("p").alias("t"))
    with pytest.raises(Exception):
        bad.collect()


def test_keyword_plans_agree_on_rare_line_breaks(spark):
    """Unicode line and paragraph separators and next-line characters end no token."""
    from jobsift.operators import keywords

    text = "spark\u2028 remote\u2029 python\u0085 remote scala"
    rows = spark.createDataFrame([(1, text)], "job_ID int, job_description string")
    lexicon = spark.createDataFrame([("the", "DT")], "word string, tag string")
    stopwords = spark.createDataFrame([("remote",)], "word string")
    inline, joined = (keywords.extract_keywords(rows, lexicon, stopwords, plan=plan).first().keywords for plan in ("inline", "join"))
    assert inline == joined
