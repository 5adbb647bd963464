"""Openings that were posted again under new ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.operators.components import connected_components
from jobsift.operators.joins import join_counted
from jobsift.operators.sketches import WHITE_SPACE, band_keys, shingle_sets
from jobsift.session import reliable_checkpoint

BANDS, ROWS = 20, 5


def _similar_texts(texts: DataFrame, least_similarity: float) -> DataFrame:
    """(centre, job_ID) links between texts with overlapping shingle sets.

    Texts that agree in a band of minima are compared with one of them, the
    centre, which differs from band to band; so links grow with the number of
    texts, not with the square of a group.
    """
    hashed = F.transform("shingles", lambda s: F.xxhash64(s)).alias("shingles")
    sets = reliable_checkpoint(shingle_sets(texts.withColumn("category", F.lit(""))).select("job_ID", hashed))
    members = reliable_checkpoint(band_keys(sets.select("job_ID", F.explode("shingles").alias("h")), ["job_ID"], BANDS, ROWS))
    centres = (members.groupBy("band", "bkey").agg(F.min(F.struct(F.xxhash64("job_ID", "band").alias("order"), "job_ID")).alias("first"), F.count("*").alias("n"))
               .filter("n > 1").select("band", "bkey", F.col("first.job_ID").alias("centre")))
    pairs = members.join(centres, ["band", "bkey"]).filter("job_ID <> centre").select("centre", "job_ID").distinct()
    both = pairs.join(sets, "job_ID").join(sets.select(F.col("job_ID").alias("centre"), F.col("shingles").alias("others")), "centre")
    shared = F.size(F.array_intersect("shingles", "others"))
    return (both.withColumn("shared", shared)
            .filter(F.col("shared") >= least_similarity * (F.size("shingles") + F.size("others") - F.col("shared"))).select("centre", "job_ID"))


def distinct_openings(postings: DataFrame, least_similarity: float = 0.7) -> DataFrame:
    """The opening of each posting: the least ``job_ID`` of those whose
    descriptions are alike, and how many they are.

    ``postings`` has one row per ``job_ID``.  Descriptions with the same words in
    the same order count as one text, so a text posted thousands of times is
    compared once.  A description of fewer than three words is like no other.
    """
    words = F.btrim(F.regexp_replace("job_description", WHITE_SPACE, " "))
    rows = postings.select("job_ID", words.alias("job_description"))
    long_enough = F.size(F.split("job_description", " ")) >= 3
    keyed = rows.withColumn("text", F.when(long_enough, F.sha2("job_description", 256)))
    texts = reliable_checkpoint(keyed.filter("text is not null").groupBy("text")
                                .agg(F.min("job_ID").alias("job_ID"), F.first("job_description").alias("job_description"), F.count("*").alias("n")))
    groups = connected_components(_similar_texts(texts, least_similarity), "centre", "job_ID")
    openings = reliable_checkpoint(texts.select("text", "n", F.col("job_ID").alias("node")).join(groups, "node", "left")
                                   .select("text", "n", F.coalesce("component", "node").alias("opening_id")))
    short = keyed.filter("text is null").select("job_ID", F.col("job_ID").alias("opening_id"), F.lit(1).cast("long").alias("postings"))
    sizes = reliable_checkpoint(openings.groupBy("opening_id").agg(F.sum("n").alias("postings")))
    # A text or opening that makes up much of the input is looked up where its rows lie.
    opened = reliable_checkpoint(join_counted(reliable_checkpoint(keyed.filter("text is not null").select("job_ID", "text")), openings, "text", "n").drop("text"))
    return join_counted(opened, sizes.withColumn("n", F.col("postings")), "opening_id", "n").select("job_ID", "opening_id", "postings").unionByName(short)
