"""Scoring resumes against postings.

A keyword occurrence matches a resume when its lower-cased form is a
substring of the resume text (so ``java`` matches ``javascript`` and the
empty keyword always matches); the score is matched occurrences divided by
all occurrences, times 100, NULL without keywords.

Two physical plans:

* the *array plan* (top-k requests): pick each category's k newest postings
  with a per-category top-k (Spark applies the limit before the shuffle),
  extract their keywords, broadcast that small candidate set to the
  requests, and filter the keyword arrays per pair;
* the *block plan* (:func:`best_matches`, whole categories): blocks of resumes
  meet blocks of postings, and each pair of blocks yields only the best.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift import schema
from jobsift.functions.text import absolute_link, format_percentage
from jobsift.operators.keywords import extract_keywords
from jobsift.session import reliable_checkpoint
from jobsift.sources.tables import bounded_row_count, checked_broadcast

# Candidate sets up to this many rows are broadcast to the requests.
CANDIDATE_BROADCAST_ROWS = 200_000


def filter_category(store: DataFrame, category: str | None, ignore_case: bool = False) -> DataFrame:
    """Store rows whose category equals ``category`` (a literal value, never
    SQL text); NULL selects nothing.  Exact by default; ``ignore_case``
    compares under the ``UTF8_LCASE`` collation, as a case-insensitive
    database would."""
    if category is None:
        return store.limit(0)
    if ignore_case:
        return store.filter(F.collate(F.col("category"), "UTF8_LCASE") == F.lit(category))
    return store.filter(F.col("category") == F.lit(category))


def filter_category_ignore_case(store: DataFrame, requests: DataFrame) -> DataFrame:
    """Pairs of distinct requested category text and store posting whose
    category equals it after lower-casing both; blanks are not trimmed."""
    wanted = (requests.select(F.col("category").alias("requested"))
              .where(F.col("requested").isNotNull()).distinct()
              .withColumn("_folded", F.lower("requested")))
    postings = store.select("job_ID", "category", F.lower("category").alias("_folded"))
    return wanted.join(postings, "_folded").select("requested", "job_ID", "category")


def newest_first(*partition_cols: str):
    """Window ordering rows newest first, ties by job_ID ascending."""
    return Window.partitionBy(*partition_cols).orderBy(F.col("timeScraped").desc(), F.col("job_ID").asc())


def latest_postings_all(store: DataFrame, k: int | None = 10) -> DataFrame:
    """The k newest postings of every category, with ``rank`` 1..k.

    ``row_number() <= k`` lets Spark insert a partial per-group limit before
    the shuffle, so a category holding most rows ships at most k rows per
    map task.  ``k=None`` ranks every posting.
    """
    ranked = store.withColumn("rank", F.row_number().over(newest_first("category")))
    return ranked if k is None else ranked.filter(F.col("rank") <= k)


def latest_postings(store: DataFrame, category: str | None, k: int | None = 10) -> DataFrame:
    """The k newest postings of one category (exact match), ``rank`` first."""
    ranked = latest_postings_all(filter_category(store, category), k)
    return ranked.select("rank", *schema.POSTING_COLUMNS)


def newest_candidates(store: DataFrame, k: int | None = 10) -> DataFrame:
    """Full store rows of each category's k newest postings, with ``rank``.

    The top-k runs on a narrow projection (id, category, time), so wide rows
    with descriptions are never sorted; the winners' rows are then fetched
    with a broadcast join when the winner set passed its size check.  That
    second read skips files and row groups older than the oldest winner.  The
    result carries the size check as ``size_checked`` metadata for later joins.
    """
    top = latest_postings_all(store.select("job_ID", "category", "timeScraped"), k).select("job_ID", "rank", "timeScraped")
    if k is not None:
        # k rows per category: checkpoint so the store is ranked once, not
        # again for the size check and the join.
        top = reliable_checkpoint(top)
        oldest, undated = top.agg(F.unix_micros(F.min("timeScraped")), F.count_if(F.col("timeScraped").isNull())).first()
        if oldest is not None and not undated:
            store = store.filter(F.col("timeScraped") >= F.timestamp_micros(F.lit(oldest)))
    top = top.drop("timeScraped")
    small = k is not None and bounded_row_count(top, CANDIDATE_BROADCAST_ROWS) is not None
    out = store.join(F.broadcast(top) if small else top, "job_ID")
    return out.withMetadata("rank", {"size_checked": small})


def _is_size_checked(candidates: DataFrame) -> bool:
    field = next((f for f in candidates.schema.fields if f.name == "rank"), None)
    return bool(field is not None and field.metadata.get("size_checked"))


def _attach_candidates(left: DataFrame, candidates: DataFrame) -> DataFrame:
    """Equi-join on category; the candidate side is broadcast after a size
    check (skipped when the candidates come from an already checked top-k)."""
    if _is_size_checked(candidates) or bounded_row_count(candidates, CANDIDATE_BROADCAST_ROWS) is not None:
        candidates = F.broadcast(candidates)
    return left.join(candidates, "category")


def pair_resumes(requests: DataFrame, store: DataFrame, k: int | None = 10) -> DataFrame:
    """One row per request and candidate posting of exactly its category."""
    candidates = latest_postings_all(store.select("job_ID", "category", "timeScraped"), k)
    pairs = _attach_candidates(requests.select("request_id", "resume_id", "category"), candidates)
    return pairs.select("request_id", "resume_id", "job_ID", F.col("rank").cast("int"))


def score_columns(keywords: Column, resume_text: Column) -> dict[str, Column]:
    """Matched and unmatched occurrences (lower-cased, in order) and the score."""
    lowered = F.transform(keywords, lambda k: F.lower(k))
    matched = F.filter(lowered, lambda k: resume_text.contains(k))
    unmatched = F.filter(lowered, lambda k: ~resume_text.contains(k))
    n = F.size(keywords)
    pct = F.when(n > 0, (F.size(matched) / n) * F.lit(100.0))
    return {"matched": matched, "unmatched_keywords": unmatched, "match_pct": pct.cast("double")}


def scored_candidates(requests: DataFrame, store: DataFrame, decoded: DataFrame,
                      lexicon: DataFrame, stopwords: DataFrame, k: int | None = 10) -> DataFrame:
    """Distinct (resume_id, category) requests with a readable resume, paired
    with the category's k newest postings and scored."""
    subs = (requests.select("resume_id", "category").distinct()
            .join(decoded.filter(F.col("error").isNull()).select("resume_id", "resume_text"), "resume_id"))
    candidates = extract_keywords(newest_candidates(store, k), lexicon, stopwords)
    pairs = _attach_candidates(subs, candidates)
    return pairs.withColumns(score_columns(F.col("keywords"), F.col("resume_text")))


def match_details(requests: DataFrame, store: DataFrame, decoded: DataFrame,
                  lexicon: DataFrame, stopwords: DataFrame, k: int | None = 10) -> DataFrame:
    """All keywords, unmatched keywords and score per distinct resume and
    candidate posting; repeated requests give one pair."""
    scored = scored_candidates(requests, store, decoded, lexicon, stopwords, k)
    return scored.select(
        "resume_id", "category", "job_ID",
        F.col("keywords").alias("total_keywords"), "unmatched_keywords", "match_pct",
        F.col("matched").alias("matched_keywords"),
    )


def check_resume(requests: DataFrame, store: DataFrame, decoded: DataFrame,
                 lexicon: DataFrame, stopwords: DataFrame, k: int | None = 10,
                 link_prefix: str = schema.DEFAULT_LINK_PREFIX) -> DataFrame:
    """For every request, its category's k newest postings, scored.

    Resumes are decoded once (``decoded`` is :func:`resume_text` output) and
    scored once per distinct (resume, category); requests then pick up their
    scores.  A missing or unreadable resume keeps its rows with a NULL score
    and a non-NULL ``error``.
    """
    candidates = extract_keywords(newest_candidates(store, k), lexicon, stopwords)
    wanted = requests.select("resume_id", "category").distinct()
    resumes = decoded.select("resume_id", "resume_text", F.col("error").alias("_decode_error"),
                             F.lit(True).alias("_known"))
    pairs = _attach_candidates(wanted.join(resumes, "resume_id", "left"), candidates)
    scores = score_columns(F.col("keywords"), F.coalesce(F.col("resume_text"), F.lit("")))
    error = F.when(F.col("_known").isNull(), F.lit("missing_resume")).otherwise(F.col("_decode_error"))
    scored = pairs.select(
        "resume_id", F.col("rank").cast("int").alias("rank"),
        "job_ID", "job_title", "company", "location",
        absolute_link("job_link", link_prefix).alias("job_link"),
        "salary", "category", "timeScraped",
        F.when(error.isNull(), scores["match_pct"]).alias("match_pct"),
        error.alias("error"),
    )
    asked = requests.select("request_id", F.col("resume_id").alias("_resume"), F.col("category").alias("_category"))
    same = F.col("_resume").eqNullSafe(F.col("resume_id")) & (F.col("_category") == F.col("category"))
    return asked.join(scored, same).select("request_id", *scored.columns)


def result_projection(checked: DataFrame) -> DataFrame:
    """The result row a user receives: no description or keyword lists,
    score rendered as text."""
    return checked.select(
        "request_id", "rank", "job_ID", "job_title", "company", "location", "job_link",
        "salary", "category", "timeScraped", format_percentage("match_pct").alias("match_text"),
    )


def display_projection(results: DataFrame) -> DataFrame:
    """The columns of the browser table: the result without id and scrape time."""
    return results.drop("job_ID", "timeScraped")


def results_json(requests: DataFrame, results: DataFrame) -> DataFrame:
    """One JSON array per request: one 9-string array per result row in rank
    order, ``[]`` when the request has no postings."""
    ts = F.col("timeScraped")
    ts_text = F.when(F.date_format(ts, "SSSSSS") == "000000", F.date_format(ts, "yyyy-MM-dd HH:mm:ss")) \
        .otherwise(F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    row = F.array("job_ID", "job_title", "company", "location", "job_link", "salary", "category",
                  ts_text, "match_text")
    grouped = (results.groupBy("request_id")
               .agg(F.array_sort(F.collect_list(F.struct(F.col("rank"), row.alias("r")))).alias("_rows")))
    body = F.to_json(F.transform(F.col("_rows"), lambda s: s["r"]))
    return (requests.select("request_id").join(grouped, "request_id", "left")
            .select("request_id", F.coalesce(body, F.lit("[]")).alias("body")))


def request_errors(requests: DataFrame, resumes: DataFrame, decoded: DataFrame,
                   store: DataFrame) -> DataFrame:
    """Requests that cannot be served: missing_resume, unreadable_resume or
    unknown_category (first that applies)."""
    known = resumes.select("resume_id", F.lit(True).alias("_exists"))
    readable = decoded.select("resume_id", F.col("error").isNull().alias("_readable"))
    categories = store.select("category").distinct().withColumn("_stored", F.lit(True))
    joined = (requests.select("request_id", "resume_id", "category")
              .join(known, "resume_id", "left").join(readable, "resume_id", "left")
              .join(categories, "category", "left"))
    reason = (F.when(F.col("_exists").isNull(), F.lit("missing_resume"))
              .when(~F.coalesce(F.col("_readable"), F.lit(False)), F.lit("unreadable_resume"))
              .when(F.col("_stored").isNull(), F.lit("unknown_category")))
    return joined.select("request_id", "resume_id", "category", reason.alias("reason")) \
        .filter(F.col("reason").isNotNull())


def skill_gaps(requests: DataFrame, store: DataFrame, decoded: DataFrame,
               lexicon: DataFrame, stopwords: DataFrame, k: int = 10, top: int = 20) -> DataFrame:
    """Per readable (resume, category): the non-empty keywords the resume
    misses among the category's k newest postings, most widespread first.

    A resume misses a keyword in all postings or in none, so occurrences are
    counted once per category and each resume only filters and sorts that list.
    """
    held = extract_keywords(newest_candidates(store, k), lexicon, stopwords).select(
        "category", "job_ID", F.explode(F.transform("keywords", lambda x: F.lower(x))).alias("keyword")).filter(F.col("keyword") != "")
    counts = held.groupBy("category", "keyword").agg(F.count(F.lit(1)).alias("occurrences"), F.countDistinct("job_ID").alias("postings"))
    wanted = counts.groupBy("category").agg(F.collect_list(F.struct("keyword", "occurrences", "postings")).alias("wanted"))
    texts = decoded.filter(F.col("error").isNull()).groupBy("resume_id").agg(F.collect_list("resume_text").alias("texts"))
    asked = requests.select("resume_id", "category").distinct().join(texts, "resume_id").join(checked_broadcast(wanted), "category")

    def missed(word: Column) -> Column:
        times = F.size(F.filter("texts", lambda text: ~text.contains(word["keyword"])))
        return F.struct((-word["postings"]).alias("postings"), (-word["occurrences"] * times).alias("occurrences"), word["keyword"].alias("keyword"))

    gaps = F.filter(F.transform("wanted", missed), lambda x: x["occurrences"] < 0)
    return (asked.select("resume_id", "category", F.posexplode(F.slice(F.array_sort(gaps), 1, top)).alias("rank", "x"))
            .select("resume_id", "category", (F.col("rank") + 1).cast("int").alias("rank"), "x.keyword",
                    (-F.col("x.occurrences")).alias("occurrences"), (-F.col("x.postings")).alias("postings")))


# Whole categories are scored in blocks of so many postings and resumes.  Each side is
# copied once for every block of the other, so larger blocks write less.
BLOCK_POSTINGS, BLOCK_RESUMES = 5000, 1000
MOST_TASKS = 10_000


def _best_of_block(k: int, resumes: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
    """The k best postings of one block for each resume of one block."""
    postings = postings.sort_values(["time", "job_ID"], ascending=[False, True], ignore_index=True)
    sizes = postings["keywords"].map(len).to_numpy(int)
    codes, words = pd.factorize(pd.Series([w for own in postings["keywords"] for w in own], dtype=object))
    owner = np.repeat(np.arange(len(postings)), sizes)
    found = []
    for resume in resumes.itertuples(index=False):
        held = np.fromiter((word in resume.resume_text for word in words), bool, len(words))
        matched = np.bincount(owner[held[codes]], minlength=len(postings))
        score = np.divide(matched, sizes, out=np.full(len(postings), np.nan), where=sizes > 0) * 100.0
        best = np.argsort(-score, kind="stable")[:k]
        found.append(postings.loc[best, ["category", "job_ID", "time"]]
                     .assign(resume_id=resume.resume_id, match_pct=[None if np.isnan(x) else x for x in score[best]]))
    return pd.concat(found) if found and len(postings) else pd.DataFrame(columns=["category", "job_ID", "time", "resume_id", "match_pct"])


def best_matches(requests: DataFrame, store: DataFrame, decoded: DataFrame,
                 lexicon: DataFrame, stopwords: DataFrame, k: int = 10) -> DataFrame:
    """For each distinct (resume, category) with a readable resume, the k
    postings of the whole category with the highest score; NULL scores last,
    ties newest first, then job_ID.

    Each block of resumes meets each block of its category's postings in one
    task, which looks up every distinct keyword of the block once per resume
    and returns only the k best.  Blocks have a bounded number of rows however
    large the category is.
    """
    subs = (requests.select("resume_id", "category").where(F.col("category").isNotNull()).distinct()
            .join(decoded.filter(F.col("error").isNull()).select("resume_id", "resume_text"), "resume_id"))
    subs = reliable_checkpoint(subs)
    keys = ["category", "resume_blocks", "posting_blocks"]
    wanted = subs.groupBy("category").agg(F.ceil(F.count("*") / BLOCK_RESUMES).cast("int").alias("resume_blocks"))
    blocks = reliable_checkpoint(wanted.join(store.groupBy("category").agg(
        F.ceil(F.count("*") / BLOCK_POSTINGS).cast("int").alias("posting_blocks")), "category"))
    # As many tasks as pairs of blocks: their rows are few, but each takes long.
    tasks = blocks.agg(F.sum(F.col("resume_blocks").cast("long") * F.col("posting_blocks"))).first()[0] or 1
    blocks = checked_broadcast(blocks)

    def placed(rows: DataFrame, key: str, own: str, other: str) -> DataFrame:
        """Rows in a block of their own kind, once for each block of the other."""
        return (rows.join(blocks, "category").withColumn(own, F.pmod(F.xxhash64(key), F.col(own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .repartition(min(tasks, MOST_TASKS), *keys))

    postings = extract_keywords(store.join(blocks.select("category"), "category", "left_semi"), lexicon, stopwords).select(
        "job_ID", "category", F.unix_micros("timeScraped").alias("time"), F.transform("keywords", lambda x: F.lower(x)).alias("keywords"))
    best = (placed(subs, "resume_id", "resume_blocks", "posting_blocks").groupBy(*keys)
            .cogroup(placed(postings, "job_ID", "posting_blocks", "resume_blocks").groupBy(*keys))
            .applyInPandas(lambda resumes, rows: _best_of_block(k, resumes, rows),
                           "category string, job_ID string, time long, resume_id long, match_pct double"))
    w = Window.partitionBy("resume_id", "category").orderBy(
        F.col("match_pct").desc_nulls_last(), F.col("time").desc(), F.col("job_ID").asc())
    return (best.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("resume_id", "category", F.col("rank").cast("int"), "job_ID", "match_pct"))
