"""Postings that applicants are likely to apply for next.

Alternating least squares learns a few taste factors per applicant and posting from
who applied for what.  Each task then scores some applicants against some postings
and keeps the best that they haven't applied for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.session import reliable_checkpoint

#: Applicants that meet in one task, and how many times more postings do.  Every applicant is
#: sent to each block of postings and back with k of them, every posting to each block of applicants.
BLOCK, MORE_POSTINGS = 10_000, 5
#: Applicants that are scored at a time.
AT_ONCE = 100
FACTORS, ROUNDS = 16, 10
#: How much more an application tells than none, and the pull of factors to zero.
CONFIDENCE, PULL = 10.0, 1.0
FOUND = "applicant_id long, job_ID string, score double"


def _number(column: str):
    """The model wants 31-bit numbers; the few ids that share one share factors."""
    return F.pmod(F.xxhash64(column), F.lit((1 << 31) - 1)).cast("int")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """One row of factors each; zeros where the model has none."""
    out = np.zeros((len(column), FACTORS))
    for i, factors in enumerate(column.to_pylist()):
        if factors:
            out[i] = factors
    return out


def _best(k: int, applicants: pa.Table, postings: pa.Table) -> pa.Table:
    postings = postings.sort_by("job_ID")
    ids = postings["job_ID"].to_pylist()
    at = {job: i for i, job in enumerate(ids)}
    out: tuple[list, list, list] = [], [], []
    offered = _matrix(postings["factors"]).T if ids else None
    for start in range(0, len(applicants) if ids else 0, AT_ONCE):
        some = applicants.slice(start, AT_ONCE)
        scores = _matrix(some["factors"]) @ offered
        for row, applied in zip(scores, some["applied"].to_pylist()):
            row[[at[job] for job in applied or ()]] = -np.inf
        # Only scores that reach an applicant's k-th best are sorted.
        bars = np.partition(scores, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(some), -np.inf)
        for who, row, bar in zip(some["applicant_id"].to_pylist(), scores, bars):
            reached = np.flatnonzero((row >= bar) & (row > -np.inf))
            best = reached[np.argsort(-row[reached], kind="stable")[:k]].tolist()
            out[0].extend([who] * len(best))
            out[1].extend(ids[i] for i in best)
            out[2].extend(row[best].tolist())
    return pa.table({"applicant_id": pa.array(out[0], pa.int64()), "job_ID": pa.array(out[1], pa.string()), "score": pa.array(out[2], pa.float64())})


def recommend_postings(applications: DataFrame, store: DataFrame, before: str = "2024-06-01 00:00:00", k: int = 10) -> DataFrame:
    """(applicant_id, rank, job_ID, score): for everyone who applied ``before`` a time
    (UTC) the ``k`` stored postings that suit them best, without those they had
    applied for.

    Nothing is learned from later applications.  There are fewer than ``k`` rows only
    for applicants who have fewer stored postings left.
    """
    known = reliable_checkpoint(applications.filter(F.col("applied_at") < F.lit(before.replace(" ", "T") + "Z").cast("timestamp"))
                                .filter("applicant_id is not null and job_ID is not null").select("applicant_id", "job_ID").distinct())
    applicants, postings = known.select("applicant_id").distinct(), store.select("job_ID").distinct()
    blocks, parts = (max(1, -(-df.count() // size)) for df, size in ((postings, BLOCK * MORE_POSTINGS), (applicants, BLOCK)))
    if known.isEmpty():
        return known.select("applicant_id", F.lit(1).alias("rank"), "job_ID", F.lit(0.0).alias("score"))
    model = ALS(rank=FACTORS, maxIter=ROUNDS, regParam=PULL, alpha=CONFIDENCE, implicitPrefs=True, seed=7, userCol="who", itemCol="what", ratingCol="applied").fit(
        known.select(_number("applicant_id").alias("who"), _number("job_ID").alias("what"), F.lit(1.0).alias("applied")))

    def block():
        return F.pmod(F.xxhash64("job_ID"), F.lit(blocks)).cast("int").alias("block")

    def everywhere(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    taste = applicants.withColumn("id", _number("applicant_id")).join(model.userFactors.withColumnRenamed("features", "factors"), "id", "left").drop("id")
    offer = postings.withColumn("id", _number("job_ID")).join(model.itemFactors.withColumnRenamed("features", "factors"), "id", "left").drop("id")
    applied = known.join(postings, "job_ID", "left_semi").groupBy("applicant_id", block()).agg(F.collect_list("job_ID").alias("applied"))
    asked = (taste.withColumn("part", F.pmod(F.xxhash64("applicant_id"), F.lit(parts)).cast("int")).withColumn("block", everywhere(blocks))
             .join(applied, ["applicant_id", "block"], "left"))
    held = offer.select("job_ID", "factors", block()).withColumn("part", everywhere(parts))
    found = asked.groupBy("block", "part").cogroup(held.groupBy("block", "part")).applyInArrow(lambda a, b: _best(k, a, b), FOUND)
    rank = F.row_number().over(Window.partitionBy("applicant_id").orderBy(F.desc("score"), "job_ID"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("applicant_id", "rank", "job_ID", "score")
