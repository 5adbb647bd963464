"""Bounded-memory summaries of keyword demand and near-duplicate postings.

* Distinct keywords per category: HyperLogLog++ (``approx_count_distinct``).
* Heavy hitters per category: ``approx_top_k``, whose tasks each keep a
  bounded number of counters and shuffle only those.
* Near duplicates: MinHash signatures of 3-word shingle sets with LSH
  banding give candidate pairs; exact Jaccard similarity is computed for the
  candidates.  Postings with identical shingle sets share one set id, so
  banding and verification work on distinct sets only; pairs are produced
  by joins on the (set id, posting) membership table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.session import reliable_checkpoint

# Keywords at 0.5% of a total or more can be 200 at most.
MOST_HEAVY_HITTERS = 200
TRACKED_KEYWORDS = 20_000


def approx_distinct_keywords(occurrences: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``category``, estimated number of distinct ``keyword`` values."""
    return occurrences.groupBy("category").agg(
        F.approx_count_distinct("keyword", rsd).cast("double").alias("distinct_keywords"))


def approx_top_keywords(occurrences: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Heavy hitters per category from ``(category, keyword)`` occurrences.

    Returns the keywords whose estimated count reaches ``min_share`` of their
    category's total.  With TRACKED_KEYWORDS counters an estimate is off by far
    less than 0.1% of the total, so keywords at 1% always appear and keywords
    under 0.5% never do.
    """
    top = F.expr(f"approx_top_k(keyword, {MOST_HEAVY_HITTERS}, {TRACKED_KEYWORDS})")
    found = occurrences.groupBy("category").agg(top.alias("top"), F.count("keyword").alias("total"))
    return (found.select("category", "total", F.explode("top").alias("found"))
            .filter(F.col("found.count") >= F.col("total") * min_share)
            .select("category", F.col("found.item").alias("keyword"), F.col("found.count").cast("double").alias("occurrences")))


WHITE_SPACE = "[ \\t\\n\\x0B\\f\\r]+"


def shingle_sets(postings: DataFrame, size: int = 3) -> DataFrame:
    """``job_ID``, ``category`` and the sorted distinct ``size``-word shingles
    of ``job_description``; descriptions with fewer words are dropped."""
    text = F.regexp_replace("job_description", f"^{WHITE_SPACE}|{WHITE_SPACE}$", "")
    words = F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, WHITE_SPACE))
    with_words = postings.select("job_ID", "category", words.alias("_w")).filter(F.size("_w") >= size)
    # Shingle i joins words i..i+size-1: zip `size` shifted slices of the word
    # array.  The array is referenced only outside lambdas, so it is never
    # recomputed per shingle.
    n = F.size("_w") - size + 1
    shifted = [F.slice("_w", offset + 1, F.greatest(n, F.lit(1))) for offset in range(size)]
    zipped = F.arrays_zip(*shifted)
    shingles = F.transform(zipped, lambda z: F.concat_ws(" ", *[z[str(i)] for i in range(size)]))
    return with_words.select("job_ID", "category", F.array_sort(F.array_distinct(shingles)).alias("shingles"))


def band_keys(hashes: DataFrame, keys: list[str], bands: int, rows: int) -> DataFrame:
    """(keys, band, bkey): hashes of the bands of a set's MinHash signature.

    ``hashes`` has a row (keys, h) per shingle.  The minimum of ``xxhash64(h, j)``
    for each seed j is an aggregate over fixed-width longs, partially aggregated
    before the shuffle; repeated shingles change nothing.
    """
    signed = hashes.groupBy(*keys).agg(*[F.min(F.xxhash64("h", F.lit(j))).alias(f"m{j}") for j in range(bands * rows)])
    band_hashes = F.array(*[F.xxhash64(*[F.col(f"m{b * rows + i}") for i in range(rows)]) for b in range(bands)])
    return signed.select(*keys, F.posexplode(band_hashes).alias("band", "bkey"))


#: Sets of one bucket that are paired in a task, with as many others.
BLOCK_SETS = 500


def _pairs_by_blocks(buckets: DataFrame) -> DataFrame:
    """(category, gid_a, gid_b) of the sets that share a bucket.

    A bucket's sets are dealt out to blocks, and each pair of blocks is a key of
    its own, so the pairs of a large bucket come from many tasks.
    """
    keys = ["category", "band", "bkey"]
    sizes = buckets.groupBy(*keys).agg(F.count("*").alias("n")).filter("n > 1").select(*keys, F.ceil(F.col("n") / BLOCK_SETS).cast("int").alias("blocks"))
    placed = buckets.join(sizes, keys).withColumn("block", F.pmod(F.xxhash64("gid"), F.col("blocks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    left = placed.select(*keys, F.col("gid").alias("gid_a"), F.col("block").alias("row"), F.explode(every).alias("column"))
    right = placed.select(*keys, F.col("gid").alias("gid_b"), F.explode(every).alias("row"), F.col("block").alias("column"))
    return left.join(right, [*keys, "row", "column"]).filter("gid_a < gid_b").select("category", "gid_a", "gid_b")


def near_duplicate_pairs(postings: DataFrame, bands: int = 10, rows: int = 5,
                         min_similarity: float = 0.8) -> DataFrame:
    """Pairs of postings of one category whose shingle sets have Jaccard
    similarity of at least ``min_similarity`` (exact value reported).

    With 10 bands of 5 MinHash rows a pair at similarity 0.9 becomes a
    candidate with probability above 0.9998.
    """
    sets = shingle_sets(postings)
    # Postings with identical shingle sets form one group (similarity 1),
    # identified by a SHA-256 of category and set.  Membership stays a table
    # of (gid, job_ID): no group is ever collected into one row.
    gid = F.sha2(F.concat_ws("\u0001", F.col("category"), F.array_join("shingles", "\u0002")), 256)
    # Checkpointed: shingling is the expensive step and the keyed sets feed
    # the signatures, the membership table and the verification lookups.
    keyed = reliable_checkpoint(sets.withColumn("gid", gid))
    members = keyed.select("gid", "category", "job_ID")
    exploded = keyed.select("gid", "category", F.explode("shingles").alias("s")).select("gid", "category", F.xxhash64("s").alias("h"))
    buckets = band_keys(exploded, ["gid", "category"], bands, rows)
    candidates = _pairs_by_blocks(reliable_checkpoint(buckets)).distinct()
    # Shingle sets of candidate groups only, one row per set id.
    wanted = (candidates.select(F.col("gid_a").alias("gid"))
              .unionByName(candidates.select(F.col("gid_b").alias("gid"))).distinct())
    cand_sets = keyed.join(wanted, "gid", "left_semi").select("gid", "shingles").dropDuplicates(["gid"])
    ga = cand_sets.select(F.col("gid").alias("gid_a"), F.col("shingles").alias("sa"))
    gb = cand_sets.select(F.col("gid").alias("gid_b"), F.col("shingles").alias("sb"))
    inter = F.size(F.array_intersect("sa", "sb"))
    sim = inter / (F.size("sa") + F.size("sb") - inter)
    verified = (candidates.join(ga, "gid_a").join(gb, "gid_b")
                .select("category", "gid_a", "gid_b", sim.cast("double").alias("similarity"))
                .filter(F.col("similarity") >= F.lit(min_similarity)))
    ma = members.select(F.col("gid").alias("gid_a"), F.col("job_ID").alias("x"))
    mb = members.select(F.col("gid").alias("gid_b"), F.col("job_ID").alias("y"))
    across = verified.join(ma, "gid_a").join(mb, "gid_b").select("category", "similarity", "x", "y")
    mx = members.select("gid", "category", F.col("job_ID").alias("x"))
    my = members.select(F.col("gid").alias("gid_y"), F.col("job_ID").alias("y"))
    within = (mx.join(my, F.col("gid") == F.col("gid_y")).filter(F.col("x") < F.col("y"))
              .select("category", F.lit(1.0).alias("similarity"), "x", "y"))
    pairs = across.unionByName(within)
    return pairs.select(F.least("x", "y").alias("job_ID_a"), F.greatest("x", "y").alias("job_ID_b"),
                        "category", "similarity")
